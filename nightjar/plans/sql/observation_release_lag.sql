-- Per program: rows with a parsing observation time and release date, and the days between them.
WITH o AS (
  SELECT program_id,
         datediff('day', CAST(TRY_CAST(obs_timestamp AS TIMESTAMP) AS DATE), TRY_CAST(release_date AS DATE)) AS lag
  FROM observations WHERE program_id IS NOT NULL
)
SELECT program_id, count(*) AS dated_rows, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       avg(lag) AS mean_lag_days
FROM o WHERE lag IS NOT NULL
GROUP BY program_id
