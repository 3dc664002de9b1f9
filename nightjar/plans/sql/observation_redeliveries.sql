-- Dataset ids delivered in more than one distinct version.
WITH o AS (SELECT * FROM observations WHERE dataset_id IS NOT NULL),
v AS (SELECT dataset_id, count(*) AS versions FROM (SELECT DISTINCT * FROM o) GROUP BY dataset_id)
SELECT o.dataset_id, count(*) AS rows, any_value(v.versions) AS versions,
       count(DISTINCT seeing) AS seeing_values,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM o JOIN v USING (dataset_id)
WHERE v.versions > 1
GROUP BY o.dataset_id
