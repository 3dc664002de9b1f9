-- Per roster host: maximal runs of consecutive 5-second ticks whose latest reading is high CPU.
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, sample_id DESC) AS rn
    FROM usage_samples s WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), high AS (
  SELECT host, tick, CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS cpu_pct
  FROM latest
  WHERE CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) > 90
), runs AS (
  SELECT host, tick, cpu_pct, tick - row_number() OVER (PARTITION BY host ORDER BY tick) AS run
  FROM high
)
SELECT host, make_timestamp(min(tick) * 5000000) AS start_tick,
       make_timestamp((max(tick) + 1) * 5000000) AS end_tick,
       count(*) AS ticks, max(cpu_pct) AS peak_cpu_pct
FROM runs
GROUP BY host, run
