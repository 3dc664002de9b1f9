-- Pairs of people in the same programs: number of programs and latest observation.
WITH m AS (
  SELECT DISTINCT program_id, name FROM (
    SELECT program_id, regexp_replace(unnest(string_split(investigators, '/')), '^\s+|\s+$', '', 'g') AS name
    FROM observations WHERE program_id IS NOT NULL
  ) WHERE name <> ''
), l AS (
  SELECT program_id, max(obs_timestamp) AS last_obs FROM observations GROUP BY program_id
)
SELECT a.name AS person_a, b.name AS person_b, count(DISTINCT a.program_id) AS programs, max(last_obs) AS last_obs
FROM m a JOIN m b ON a.program_id = b.program_id AND a.name < b.name JOIN l ON l.program_id = a.program_id
GROUP BY a.name, b.name
