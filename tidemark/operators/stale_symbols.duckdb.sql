-- Listed symbols whose newest non-null close (up to 2024-11-27) is more than
-- 10 days old, or that have none.
WITH newest AS (
    SELECT symbol, max(date) AS last_close_date FROM bronze_bars
    WHERE close IS NOT NULL AND date <= DATE '2024-11-27'
    GROUP BY symbol
)
SELECT l.symbol, n.last_close_date, datediff('day', n.last_close_date, DATE '2024-11-27') AS days_since_close
FROM listings l LEFT JOIN newest n ON n.symbol = l.symbol
WHERE n.last_close_date IS NULL OR datediff('day', n.last_close_date, DATE '2024-11-27') > 10
ORDER BY l.symbol
