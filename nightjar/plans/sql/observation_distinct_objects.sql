-- Per category: distinct non-NULL objects.
SELECT category, count(DISTINCT "object") AS objects
FROM observations
GROUP BY category
