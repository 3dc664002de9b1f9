-- The ten objects with most rows; ties by object.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, "object") AS INTEGER) AS rank, "object", rows
FROM (SELECT "object", count(*) AS rows FROM observations WHERE "object" IS NOT NULL GROUP BY "object")
ORDER BY rows DESC, "object"
LIMIT 10
