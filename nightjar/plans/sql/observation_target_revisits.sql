-- Per object: noon-to-noon nights observed, first and last night, longest gap in nights between consecutive ones.
WITH n AS (
  SELECT DISTINCT "object", CAST(TRY_CAST(obs_timestamp AS TIMESTAMP) - INTERVAL 12 HOUR AS DATE) AS night
  FROM observations
), g AS (
  SELECT "object", night, datediff('day', lag(night) OVER (PARTITION BY "object" ORDER BY night), night) AS gap
  FROM n WHERE "object" IS NOT NULL AND night IS NOT NULL
)
SELECT "object", count(*) AS nights, min(night) AS first_night, max(night) AS last_night,
       max(gap) AS longest_gap_nights
FROM g GROUP BY "object"
