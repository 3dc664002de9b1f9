-- The observation rows written and read back: equal to the input.
SELECT * FROM observations
