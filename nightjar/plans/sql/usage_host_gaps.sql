-- Per roster host: maximal runs of 5-second ticks, within the span of all samples, without a sample of that host.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_samples
), seen AS (
  SELECT DISTINCT host, epoch_us(ts) // 5000000 AS tick
  FROM usage_samples WHERE host IN (SELECT host FROM host_roster)
), t AS (
  SELECT host, tick FROM seen
  UNION ALL SELECT r.host, b.lo - 1 FROM host_roster r, b
  UNION ALL SELECT r.host, b.hi + 1 FROM host_roster r, b
), g AS (
  SELECT host, tick, lag(tick) OVER (PARTITION BY host ORDER BY tick) AS prev FROM t
)
SELECT host, make_timestamp((prev + 1) * 5000000) AS gap_start, make_timestamp(tick * 5000000) AS gap_end,
       tick - prev - 1 AS ticks
FROM g WHERE tick - prev > 1
