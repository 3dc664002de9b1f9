-- Per report: the CPU and memory integers read from the status line.
SELECT report_id, host, ts,
       TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) AS cpu_pct,
       TRY_CAST(NULLIF(regexp_extract(line, '^CPU\s+\S+\s+MEM\s+(-?[0-9]+)%?(\s|$)', 1), '') AS INTEGER) AS mem_pct
FROM usage_reports
