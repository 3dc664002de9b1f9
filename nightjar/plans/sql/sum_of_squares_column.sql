-- Exact sum of squared memory used.
SELECT CAST(sum(CAST(mem_used_mb AS HUGEINT) * mem_used_mb) AS DECIMAL(38,0)) AS sum_of_squares
FROM usage_samples
