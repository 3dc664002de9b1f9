-- Per roster host and day: distinct samples, those received more than 4 s after their 5-second window ended, and the share.
WITH s AS (
  SELECT DISTINCT sample_id, host, ts, received_at FROM usage_samples
  WHERE host IN (SELECT host FROM host_roster)
), l AS (
  SELECT host, CAST(ts AS DATE) AS day,
         epoch_us(received_at) - (epoch_us(ts) // 5000000 + 1) * 5000000 > 4000000 AS late
  FROM s
)
SELECT host, day, count(*) AS samples, count(*) FILTER (WHERE late) AS late_samples,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM l GROUP BY host, day
