-- Per instrument and night: span of the exposures, open shutter time and longest pause.
WITH e AS (
  SELECT upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument,
         TRY_CAST(regexp_extract(obs_timestamp, '^\s*(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)\s*$', 1) AS TIMESTAMP) AS obs_time,
         CAST(TRY_CAST(exposition_time AS FLOAT) AS DOUBLE) AS length
  FROM observations
), d AS (
  SELECT *, CAST(obs_time - INTERVAL 12 HOURS AS DATE) AS night FROM e
  WHERE instrument IS NOT NULL AND obs_time IS NOT NULL AND isfinite(length) AND length > 0
), s AS (
  SELECT instrument, night, begins, begins + length AS ends
  FROM (SELECT *, (epoch_us(obs_time) - epoch_us(CAST(night AS TIMESTAMP))) / 1000000 AS begins FROM d)
), p AS (
  SELECT *, greatest(begins - max(ends) OVER (PARTITION BY instrument, night ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pause
  FROM s
), n AS (
  SELECT instrument, night, max(ends) - min(begins) AS span_s, coalesce(sum(pause), 0) AS paused, coalesce(max(pause), 0) AS longest_pause_s
  FROM p GROUP BY instrument, night
)
SELECT instrument, night, span_s, span_s - paused AS open_s, (span_s - paused) / span_s AS open_share, longest_pause_s FROM n
