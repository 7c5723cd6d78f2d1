-- Runs of trading days on which a listed symbol has no bronze bar: every expected
-- day is listed, and missing ones are grouped by day number less their place.
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM bronze_bars)
), missing AS (
    SELECT l.symbol, d.date, d.n - row_number() OVER (PARTITION BY l.symbol ORDER BY d.n) AS run
    FROM listings l JOIN days d ON d.date >= l.listed_on AND (l.delisted_on IS NULL OR d.date <= l.delisted_on)
    WHERE NOT EXISTS (SELECT 1 FROM bronze_bars b WHERE b.symbol = l.symbol AND b.date = d.date)
)
SELECT symbol, min(date) AS first_day, max(date) AS last_day, count(*) AS days FROM missing GROUP BY symbol, run
