-- Per observing night (noon to noon) and normalised instrument: rows, distinct datasets, finite exposure.
WITH o AS (
  SELECT CAST(TRY_CAST(obs_timestamp AS TIMESTAMP) - INTERVAL 12 HOUR AS DATE) AS night,
         upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument,
         dataset_id, TRY_CAST(exposition_time AS FLOAT) AS e
  FROM observations
)
SELECT night, instrument, count(*) AS observations, count(DISTINCT dataset_id) AS datasets,
       sum(CAST(e AS DOUBLE)) FILTER (WHERE isfinite(e)) AS total_exposure_s
FROM o
GROUP BY night, instrument
