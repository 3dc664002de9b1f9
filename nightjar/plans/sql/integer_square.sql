-- Per sample: memory used and its exact square.
SELECT sample_id, mem_used_mb,
       CAST(CAST(mem_used_mb AS HUGEINT) * mem_used_mb AS DECIMAL(38,0)) AS mem_used_sq
FROM usage_samples
