-- Per 5-second tick of the span: roster hosts with a reading, mean and greatest CPU percentage of those readings.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_samples
), t AS (
  SELECT range AS tick FROM b, range(b.lo, b.hi + 1)
), latest AS (
  SELECT * FROM (
    SELECT s.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) AS rn
    FROM usage_samples s WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), per_tick AS (
  SELECT tick, count(*) AS n,
         avg(CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER)) AS mean_cpu,
         max(CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER)) AS peak_cpu
  FROM latest GROUP BY tick
)
SELECT make_timestamp(t.tick * 5000000) AS tick_start, coalesce(p.n, 0) AS hosts_reporting,
       p.mean_cpu AS mean_cpu_pct, p.peak_cpu AS peak_cpu_pct
FROM t LEFT JOIN per_tick p ON p.tick = t.tick
