-- Per normalised instrument and observing mode: rows, distinct programs, share with grism, grating or slit.
SELECT upper(regexp_replace(instrument, '^\s+|\s+$', '', 'g')) AS instrument, obs_mode,
       count(*) AS observations, count(DISTINCT program_id) AS programs,
       count(*) FILTER (WHERE grism IS NOT NULL OR grating IS NOT NULL OR slit IS NOT NULL) / count(*) AS spectral_share
FROM observations
GROUP BY 1, 2
