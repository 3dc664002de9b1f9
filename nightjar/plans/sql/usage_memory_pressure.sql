-- Per roster host and day: 5-second ticks whose latest reading has memory above 75%, and the longest unbroken run.
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) AS rn
    FROM usage_samples s WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), high AS (
  SELECT host, tick, CAST(make_timestamp(tick * 5000000) AS DATE) AS day
  FROM latest
  WHERE CAST(CASE WHEN mem_total_mb = 0 THEN NULL ELSE (100 * mem_used_mb) // mem_total_mb END AS INTEGER) > 75
), runs AS (
  SELECT host, day, tick - row_number() OVER (PARTITION BY host, day ORDER BY tick) AS run FROM high
), lens AS (
  SELECT host, day, run, count(*) AS n FROM runs GROUP BY host, day, run
)
SELECT host, day, sum(n) AS high_ticks, max(n) AS longest_run FROM lens GROUP BY host, day
