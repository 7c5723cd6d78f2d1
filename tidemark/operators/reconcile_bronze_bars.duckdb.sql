-- Keys whose bronze bar disagrees with the newest landing delivery.
WITH l AS (
    SELECT symbol, date, close FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, close DESC NULLS LAST) = 1
), b AS (
    SELECT symbol, date, count(*) AS n, max(close) AS close FROM bronze_bars GROUP BY symbol, date
), j AS (
    SELECT coalesce(l.symbol, b.symbol) AS symbol, coalesce(l.date, b.date) AS date,
           CASE WHEN b.n IS NULL THEN 'not_in_bronze'
                WHEN l.symbol IS NULL THEN 'not_in_landing'
                WHEN b.n > 1 THEN 'repeated'
                WHEN l.close IS DISTINCT FROM b.close THEN 'close_differs' END AS issue,
           l.close AS landing_close, CASE WHEN b.n = 1 THEN b.close END AS bronze_close
    FROM l FULL JOIN b ON l.symbol = b.symbol AND l.date = b.date
)
SELECT * FROM j WHERE issue IS NOT NULL
