-- The stored observation rows, unchanged.
SELECT * FROM observations
