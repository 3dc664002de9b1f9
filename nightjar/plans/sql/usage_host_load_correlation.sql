-- Per pair of roster hosts: shared 5-second ticks and correlation of their CPU percentages.
WITH latest AS (
  SELECT host, epoch_us(ts) // 5000000 AS tick, CAST(round_even(100 - cpu_idle_pct, 0) AS DOUBLE) AS cpu FROM usage_samples
  WHERE host IN (SELECT host FROM host_roster)
  QUALIFY row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) = 1
), shared AS (
  SELECT a.host AS host_a, b.host AS host_b, count(*) AS n, corr(a.cpu, b.cpu) AS r, var_pop(a.cpu) * var_pop(b.cpu) AS v
  FROM latest a JOIN latest b ON a.tick = b.tick AND a.host < b.host
  WHERE a.cpu IS NOT NULL AND b.cpu IS NOT NULL GROUP BY 1, 2
)
SELECT x.host AS host_a, y.host AS host_b, coalesce(n, 0) AS shared_ticks, CASE WHEN n > 1 AND v > 0 THEN r END AS cpu_correlation
FROM (SELECT DISTINCT host FROM host_roster) x JOIN (SELECT DISTINCT host FROM host_roster) y ON x.host < y.host
LEFT JOIN shared s ON s.host_a = x.host AND s.host_b = y.host
