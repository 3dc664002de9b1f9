-- Per program and normalised instrument: rows, exposure and the program's share of all exposure.
WITH o AS (
  SELECT program_id, upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument,
         TRY_CAST(exposition_time AS FLOAT) AS e
  FROM observations
), p AS (
  SELECT program_id, sum(CAST(e AS DOUBLE)) FILTER (WHERE isfinite(e)) AS total FROM o GROUP BY program_id
)
SELECT o.program_id, instrument, count(*) AS observations,
       sum(CAST(e AS DOUBLE)) FILTER (WHERE isfinite(e)) AS total_exposure_s,
       any_value(p.total) / NULLIF((SELECT sum(total) FROM p), 0) AS program_share
FROM o JOIN p ON p.program_id = o.program_id
GROUP BY o.program_id, instrument
