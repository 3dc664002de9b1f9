-- Distinct observation rows over all 32 columns.
SELECT DISTINCT "object", "right_ascension", "declination", "obs_timestamp", "program_id", "investigators", "obs_mode", "title", "program_type", "instrument", "category", "obs_type", "obs_nature", "dataset_id", "obs_file", "release_date", "obs_name", "obs_id", "template_id", "template_start", "exposition_time", "filter_lambda_min", "filter_lambda_max", "filter", "grism", "grating", "slit", "obs_mjd", "airmass", "seeing", "distance", "position"
FROM observations
