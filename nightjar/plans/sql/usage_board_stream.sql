-- One board line per closed 5-second window, roster hosts in position order.
WITH s AS (
  SELECT *, epoch_us(ts) // 5000000 AS tick FROM usage_samples
), last AS (
  SELECT (max(epoch_us(received_at)) - 4000000) // 5000000 - 1 AS last_tick,
         min(epoch_us(ts)) // 5000000 AS first_tick
  FROM usage_samples
), counted AS (
  SELECT * FROM s WHERE epoch_us(received_at) <= (tick + 1) * 5000000 + 4000000
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tick, host ORDER BY ts DESC, sample_id DESC) AS rn FROM counted
  ) WHERE rn = 1
), r AS (
  SELECT tick, host, sample_id,
         CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM best, last WHERE tick <= last.last_tick
), graded AS (
  SELECT tick, host, sample_id, cpu_pct, mem_pct,
         CASE WHEN cpu_pct IS NULL THEN NULL WHEN cpu_pct > 90 THEN 'high' WHEN cpu_pct > 50 THEN 'medium' WHEN cpu_pct > 10 THEN 'low' ELSE 'idle' END AS cpu_band,
       CASE WHEN mem_pct IS NULL THEN NULL WHEN mem_pct > 75 THEN 'high' WHEN mem_pct > 50 THEN 'medium' WHEN mem_pct > 20 THEN 'low' ELSE 'idle' END AS mem_band
  FROM r
), t AS (
  SELECT range AS tick FROM last, range(last.first_tick, last.last_tick + 1)
), cells AS (
  SELECT t.tick, ro.position, ro.host,
         coalesce(CASE WHEN g.cpu_pct IS NOT NULL AND g.mem_pct IS NOT NULL
                       THEN printf('CPU %3d%% MEM %3d%%', g.cpu_pct, g.mem_pct) END,
                  repeat(' ', 17)) AS cell
  FROM t CROSS JOIN host_roster ro
  LEFT JOIN graded g ON g.tick = t.tick AND g.host = ro.host
)
SELECT make_timestamp(tick * 5000000) AS tick_start,
       '| ' || string_agg(cell, ' | ' ORDER BY position, host) || ' |' AS board
FROM cells
GROUP BY tick
