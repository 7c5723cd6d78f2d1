-- Bronze bars plus the earliest delivery of every (symbol, date) bronze lacks.
WITH src AS (
    SELECT symbol, date, open, high, low, close, volume FROM bars
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY fetched_at, close NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST, volume NULLS LAST) = 1
)
SELECT * FROM bronze_bars
UNION ALL
SELECT * FROM src s WHERE NOT EXISTS (SELECT 1 FROM bronze_bars b WHERE b.symbol = s.symbol AND b.date = s.date)
