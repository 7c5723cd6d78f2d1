-- Silver prices: every bronze quote row with the UTC date and HH:mm:ss time of quoted_at.
SELECT symbol, price,
       CAST(quoted_at AT TIME ZONE 'UTC' AS DATE) AS date,
       strftime(quoted_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time
FROM bronze_quotes
