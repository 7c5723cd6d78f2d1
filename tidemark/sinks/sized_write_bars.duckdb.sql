-- A sized write changes files, not rows.
SELECT * FROM bars
