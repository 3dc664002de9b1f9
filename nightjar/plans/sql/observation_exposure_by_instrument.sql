-- Per normalised instrument: rows, finite exposures and their total.
WITH o AS (
  SELECT upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument,
         TRY_CAST(exposition_time AS FLOAT) AS e
  FROM observations
)
SELECT instrument,
       count(*) AS observations,
       count(*) FILTER (WHERE isfinite(e)) AS exposures,
       sum(CAST(e AS DOUBLE)) FILTER (WHERE isfinite(e)) AS total_exposure_s
FROM o
GROUP BY instrument
