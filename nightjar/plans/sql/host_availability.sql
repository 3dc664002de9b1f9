-- Per roster host: ticks in the span, ticks with a sample, and the share.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_samples
), seen AS (
  SELECT host, count(DISTINCT epoch_us(ts) // 5000000) AS n
  FROM usage_samples WHERE host IN (SELECT host FROM host_roster)
  GROUP BY host
)
SELECT r.host, r.position, b.hi - b.lo + 1 AS ticks,
       coalesce(seen.n, 0) AS ticks_with_reading,
       coalesce(seen.n, 0) / (b.hi - b.lo + 1) AS availability
FROM host_roster r CROSS JOIN b LEFT JOIN seen ON seen.host = r.host
