-- One board line per 5-second tick from printed reports; unparseable reports blank.
WITH b AS (
  SELECT epoch_us(min(ts)) // 5000000 AS lo, epoch_us(max(ts)) // 5000000 AS hi FROM usage_reports
), t AS (
  SELECT range AS tick FROM b, range(b.lo, b.hi + 1)
), latest AS (
  SELECT * FROM (
    SELECT r.*, epoch_us(ts) // 5000000 AS tick,
           row_number() OVER (PARTITION BY host, epoch_us(ts) // 5000000 ORDER BY ts DESC, report_id DESC) AS rn
    FROM usage_reports r WHERE host IN (SELECT host FROM host_roster)
  ) WHERE rn = 1
), p AS (
  SELECT tick, host,
         CASE WHEN TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) IS NOT NULL
               AND TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+\S+\s+MEM\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) IS NOT NULL
              THEN regexp_replace(line, '[\r\n]', '', 'g') END AS cell
  FROM latest
), cells AS (
  SELECT t.tick, r.position, r.host, coalesce(p.cell, repeat(' ', 17)) AS cell
  FROM t CROSS JOIN host_roster r
  LEFT JOIN p ON p.tick = t.tick AND p.host = r.host
)
SELECT make_timestamp(tick * 5000000) AS tick_start,
       '| ' || string_agg(cell, ' | ' ORDER BY position, host) || ' |' AS board
FROM cells
GROUP BY tick
