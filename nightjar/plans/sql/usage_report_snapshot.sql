-- Every 5-second tick x roster host, with the latest printed report parsed and graded.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_reports
), t AS (
  SELECT range AS tick FROM b, range(b.lo, b.hi + 1)
), latest AS (
  SELECT * FROM (
    SELECT r.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, report_id DESC) AS rn
    FROM usage_reports r WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), p AS (
  SELECT tick, host, report_id,
         TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) AS cpu_pct,
         TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+\S+\s+MEM\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) AS mem_pct
  FROM latest
)
SELECT make_timestamp(t.tick * 5000000) AS tick_start, r.host, r.position,
       p.report_id, p.cpu_pct, p.mem_pct,
       CASE WHEN cpu_pct IS NULL THEN NULL WHEN cpu_pct > 90 THEN 'high' WHEN cpu_pct > 50 THEN 'medium' WHEN cpu_pct > 10 THEN 'low' ELSE 'idle' END AS cpu_band,
       CASE WHEN mem_pct IS NULL THEN NULL WHEN mem_pct > 75 THEN 'high' WHEN mem_pct > 50 THEN 'medium' WHEN mem_pct > 20 THEN 'low' ELSE 'idle' END AS mem_band
FROM t CROSS JOIN host_roster r
LEFT JOIN p ON p.tick = t.tick AND p.host = r.host
