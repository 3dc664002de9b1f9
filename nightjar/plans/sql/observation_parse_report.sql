-- Per measure: rows, NULL text, parsed and rejected values.
SELECT 'exposition_time' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE exposition_time IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(exposition_time AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE exposition_time IS NOT NULL AND TRY_CAST(exposition_time AS FLOAT) IS NULL) AS rejected
FROM observations
UNION ALL
SELECT 'filter_lambda_min' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE filter_lambda_min IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(filter_lambda_min AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE filter_lambda_min IS NOT NULL AND TRY_CAST(filter_lambda_min AS FLOAT) IS NULL) AS rejected
FROM observations
UNION ALL
SELECT 'filter_lambda_max' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE filter_lambda_max IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(filter_lambda_max AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE filter_lambda_max IS NOT NULL AND TRY_CAST(filter_lambda_max AS FLOAT) IS NULL) AS rejected
FROM observations
UNION ALL
SELECT 'obs_mjd' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE obs_mjd IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(obs_mjd AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE obs_mjd IS NOT NULL AND TRY_CAST(obs_mjd AS FLOAT) IS NULL) AS rejected
FROM observations
UNION ALL
SELECT 'airmass' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE airmass IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(airmass AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE airmass IS NOT NULL AND TRY_CAST(airmass AS FLOAT) IS NULL) AS rejected
FROM observations
UNION ALL
SELECT 'seeing' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE seeing IS NULL) AS null_text,
  count(*) FILTER (WHERE TRY_CAST(seeing AS FLOAT) IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE seeing IS NOT NULL AND TRY_CAST(seeing AS FLOAT) IS NULL) AS rejected
FROM observations
