-- One board line per 5-second tick, roster hosts in position order.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_samples
), t AS (
  SELECT range AS tick FROM b, range(b.lo, b.hi + 1)
), latest AS (
  SELECT * FROM (
    SELECT s.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) AS rn
    FROM usage_samples s WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), p AS (
  SELECT tick, host,
         CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM latest
), cells AS (
  SELECT t.tick, r.position, r.host,
         coalesce(CASE WHEN p.cpu_pct IS NOT NULL AND p.mem_pct IS NOT NULL
                       THEN printf('CPU %3d%% MEM %3d%%', p.cpu_pct, p.mem_pct) END,
                  repeat(' ', 17)) AS cell
  FROM t CROSS JOIN host_roster r
  LEFT JOIN p ON p.tick = t.tick AND p.host = r.host
)
SELECT make_timestamp(tick * 5000000) AS tick_start,
       '| ' || string_agg(cell, ' | ' ORDER BY position, host) || ' |' AS board
FROM cells
GROUP BY tick
