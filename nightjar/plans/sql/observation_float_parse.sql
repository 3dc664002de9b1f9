-- The six measures parsed to 32-bit floats, bad text to NULL.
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
  TRY_CAST("exposition_time" AS FLOAT) AS "exposition_time",
  TRY_CAST("filter_lambda_min" AS FLOAT) AS "filter_lambda_min",
  TRY_CAST("filter_lambda_max" AS FLOAT) AS "filter_lambda_max",
  "filter",
  "grism",
  "grating",
  "slit",
  TRY_CAST("obs_mjd" AS FLOAT) AS "obs_mjd",
  TRY_CAST("airmass" AS FLOAT) AS "airmass",
  TRY_CAST("seeing" AS FLOAT) AS "seeing",
  "distance",
  "position"
FROM observations
