-- Per sample: the fixed-width status line, NULL when a percentage is NULL.
WITH p AS (
  SELECT sample_id,
         CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct,
         CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) AS mem_pct
  FROM usage_samples
)
SELECT sample_id,
       CASE WHEN cpu_pct IS NULL OR mem_pct IS NULL THEN NULL
            ELSE printf('CPU %3d%% MEM %3d%%', cpu_pct, mem_pct) END AS line
FROM p
