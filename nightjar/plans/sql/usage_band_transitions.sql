-- Per roster host: CPU band changes between consecutive 5-second readings (latest sample per tick).
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) AS rn
    FROM usage_samples s WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), graded AS (
  SELECT host, tick,
         CASE WHEN c IS NULL THEN NULL WHEN c > 90 THEN 'high' WHEN c > 50 THEN 'medium'
              WHEN c > 10 THEN 'low' ELSE 'idle' END AS band
  FROM (SELECT host, tick, CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS c FROM latest)
), seq AS (
  SELECT host, band, lag(band) OVER (PARTITION BY host ORDER BY tick) AS from_band
  FROM graded WHERE band IS NOT NULL
)
SELECT host, from_band, band AS to_band, count(*) AS transitions
FROM seq WHERE from_band IS NOT NULL AND from_band <> band
GROUP BY host, from_band, band
