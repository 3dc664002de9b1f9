-- Per host and hour of day: distinct samples, mean and peak CPU and memory percentages.
WITH s AS (SELECT DISTINCT * FROM usage_samples),
p AS (
  SELECT host, CAST(hour(ts) AS INTEGER) AS hour,
         CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM s
)
SELECT host, hour, count(*) AS samples, avg(cpu_pct) AS mean_cpu_pct, avg(mem_pct) AS mean_mem_pct,
       max(cpu_pct) AS peak_cpu_pct, max(mem_pct) AS peak_mem_pct
FROM p
GROUP BY host, hour
