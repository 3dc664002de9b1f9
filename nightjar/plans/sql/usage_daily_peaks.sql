-- Per host and day: distinct samples, peak CPU and memory percentages.
WITH p AS (
  SELECT host, CAST(ts AS DATE) AS day, sample_id,
         CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM usage_samples
)
SELECT host, day, count(DISTINCT sample_id) AS samples,
       max(cpu_pct) AS peak_cpu_pct, max(mem_pct) AS peak_mem_pct
FROM p
GROUP BY host, day
