-- Number of observation rows.
SELECT count(*) AS rows FROM observations
