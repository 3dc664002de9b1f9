-- One row per sample id (repeated deliveries are identical rows).
SELECT DISTINCT * FROM usage_samples
