-- Per program: rows, distinct datasets and objects, finite exposure, time span.
WITH o AS (
  SELECT program_id, dataset_id, "object", obs_timestamp,
         TRY_CAST(exposition_time AS FLOAT) AS e
  FROM observations
  WHERE program_id IS NOT NULL
)
SELECT program_id,
       count(*) AS observations,
       count(DISTINCT dataset_id) AS datasets,
       count(DISTINCT "object") AS objects,
       sum(CAST(e AS DOUBLE)) FILTER (WHERE isfinite(e)) AS total_exposure_s,
       min(obs_timestamp) AS first_obs,
       max(obs_timestamp) AS last_obs
FROM o
GROUP BY program_id
