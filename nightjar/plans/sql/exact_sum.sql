-- Exact total of memory used.
SELECT CAST(sum(CAST(mem_used_mb AS HUGEINT)) AS DECIMAL(38,0)) AS total_mem_used_mb
FROM usage_samples
