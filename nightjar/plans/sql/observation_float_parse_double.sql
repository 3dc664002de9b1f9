-- The six measures parsed to 64-bit doubles, bad text to NULL.
SELECT
  "object",
  "right_ascension",
  "declination",
  "obs_timestamp",
  "program_id",
  "investigators",
  "obs_mode",
  "title",
  "program_type",
  "instrument",
  "category",
  "obs_type",
  "obs_nature",
  "dataset_id",
  "obs_file",
  "release_date",
  "obs_name",
  "obs_id",
  "template_id",
  "template_start",
  TRY_CAST("exposition_time" AS DOUBLE) AS "exposition_time",
  TRY_CAST("filter_lambda_min" AS DOUBLE) AS "filter_lambda_min",
  TRY_CAST("filter_lambda_max" AS DOUBLE) AS "filter_lambda_max",
  "filter",
  "grism",
  "grating",
  "slit",
  TRY_CAST("obs_mjd" AS DOUBLE) AS "obs_mjd",
  TRY_CAST("airmass" AS DOUBLE) AS "airmass",
  TRY_CAST("seeing" AS DOUBLE) AS "seeing",
  "distance",
  "position"
FROM observations
