-- Distinct samples received more than 4 s after their 5-second window ended.
WITH w AS (
  SELECT DISTINCT sample_id, host, ts, received_at,
         epoch_us(ts) // 5000000 AS tick
  FROM usage_samples
)
SELECT sample_id, host, ts, received_at,
       make_timestamp(tick * 5000000) AS window_start,
       (epoch_us(received_at) - (tick + 1) * 5000000) / 1e6 AS delay_s
FROM w
WHERE epoch_us(received_at) - (tick + 1) * 5000000 > 4000000
