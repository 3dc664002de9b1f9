-- Reports without both percentages, with the reason.
SELECT report_id, host, ts, line,
       CASE WHEN line IS NULL THEN 'no_reply'
            WHEN regexp_matches(line, '^\s*$') THEN 'empty'
            ELSE 'malformed' END AS reason
FROM usage_reports
WHERE TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) IS NULL
   OR TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+\S+\s+MEM\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) IS NULL
