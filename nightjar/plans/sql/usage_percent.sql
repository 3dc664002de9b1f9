-- Per sample: CPU (100 - idle, half to even) and memory (floor of used share) percentages.
SELECT sample_id, host, ts,
       CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
FROM usage_samples
