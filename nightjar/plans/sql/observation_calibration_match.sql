-- For every science exposure and kind of calibration: the closest one by the same instrument.
WITH e AS (
  SELECT DISTINCT dataset_id, upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument, obs_type, obs_nature AS kind,
         TRY_CAST(regexp_extract(obs_timestamp, '^\s*(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)\s*$', 1) AS TIMESTAMP) AS obs_time
  FROM observations
), c AS (
  SELECT * FROM e WHERE obs_type = 'CALIB' AND kind IS NOT NULL AND dataset_id IS NOT NULL AND instrument IS NOT NULL AND obs_time IS NOT NULL
), s AS (
  SELECT DISTINCT dataset_id, instrument, obs_time FROM e
  WHERE obs_type = 'SCIENCE' AND dataset_id IS NOT NULL AND instrument IS NOT NULL AND obs_time IS NOT NULL
)
SELECT s.dataset_id, s.instrument, s.obs_time, k.kind, c.dataset_id AS calibration_id, c.obs_time AS calibration_time,
       abs(epoch_us(c.obs_time) - epoch_us(s.obs_time)) / 1000000 AS gap_s
FROM s CROSS JOIN (SELECT DISTINCT kind FROM c) k LEFT JOIN c ON c.instrument = s.instrument AND c.kind = k.kind
QUALIFY row_number() OVER (PARTITION BY s.dataset_id, s.instrument, s.obs_time, k.kind
                           ORDER BY abs(epoch_us(c.obs_time) - epoch_us(s.obs_time)), c.obs_time, c.dataset_id) = 1
