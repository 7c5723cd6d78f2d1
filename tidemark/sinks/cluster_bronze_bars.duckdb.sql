-- Clustering changes files, not rows.
SELECT * FROM bronze_bars
