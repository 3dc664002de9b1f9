-- Samples per measure and band, NULL band included.
WITH p AS (
  SELECT CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM usage_samples
), b AS (
  SELECT CASE WHEN cpu_pct IS NULL THEN NULL WHEN cpu_pct > 90 THEN 'high' WHEN cpu_pct > 50 THEN 'medium' WHEN cpu_pct > 10 THEN 'low' ELSE 'idle' END AS cpu_band,
       CASE WHEN mem_pct IS NULL THEN NULL WHEN mem_pct > 75 THEN 'high' WHEN mem_pct > 50 THEN 'medium' WHEN mem_pct > 20 THEN 'low' ELSE 'idle' END AS mem_band
  FROM p
)
SELECT 'cpu' AS measure, cpu_band AS band, count(*) AS samples FROM b GROUP BY cpu_band
UNION ALL
SELECT 'mem' AS measure, mem_band AS band, count(*) AS samples FROM b GROUP BY mem_band
