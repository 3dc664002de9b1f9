-- Targets that a program observed when another program's data on them was public.
WITH RECURSIVE text_places AS (
  SELECT DISTINCT object, regexp_extract(position, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', ['ra', 'dec']) AS p
  FROM observations WHERE object IS NOT NULL
), places AS (
  SELECT object, radians(ra) AS ra, radians(dec) AS dec FROM (
    SELECT object, TRY_CAST(p.ra AS DOUBLE) AS ra, TRY_CAST(p.dec AS DOUBLE) AS dec FROM text_places)
  WHERE ra >= 0 AND ra < 360 AND dec BETWEEN -90 AND 90
), links AS (
  SELECT DISTINCT a.object AS a, b.object AS b FROM places a JOIN places b ON a.object <> b.object AND abs(a.dec - b.dec) < radians(2.1 / 3600)
  WHERE degrees(2 * asin(sqrt(sin((a.dec - b.dec) / 2) ** 2 + cos(a.dec) * cos(b.dec) * sin((a.ra - b.ra) / 2) ** 2))) * 3600 <= 2
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), named AS (
  SELECT o.object, o.observations, least(o.object, coalesce(r.b, o.object)) AS target
  FROM (SELECT object, count(*) AS observations FROM observations WHERE object IS NOT NULL GROUP BY object) o
  LEFT JOIN (SELECT a, min(b) AS b FROM reached GROUP BY a) r ON r.a = o.object
)
, s AS (
  SELECT o.program_id, n.target, upper(regexp_replace(o.instrument, '^\s+|\s+$', '', 'g')) AS instrument, o.dataset_id,
         TRY_CAST(regexp_extract(o.obs_timestamp, '^\s*(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)\s*$', 1) AS TIMESTAMP) AS obs_time,
         TRY_CAST(regexp_extract(o.release_date, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS released
  FROM observations o JOIN named n ON n.object = o.object
  WHERE o.obs_type = 'SCIENCE' AND o.program_id IS NOT NULL AND o.dataset_id IS NOT NULL AND o.instrument IS NOT NULL
), f AS (
  SELECT program_id, target, instrument, min(obs_time) AS first_obs FROM s WHERE obs_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT f.program_id, f.target, f.instrument, f.first_obs, count(DISTINCT s.dataset_id) AS public_datasets, min(s.released) AS public_since
FROM f JOIN s ON s.target = f.target AND s.instrument = f.instrument AND s.program_id <> f.program_id
  AND s.obs_time < f.first_obs AND s.released <= CAST(f.first_obs AS DATE)
GROUP BY 1, 2, 3, 4
