-- Names of targets whose places lie within 2 arcseconds, directly or through others.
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
SELECT object, target, count(*) OVER (PARTITION BY target) AS names, observations FROM named
