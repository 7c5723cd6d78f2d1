-- Bronze quotes whose symbol has no landing quote, plus the newest landing quote of every symbol.
WITH src AS (
    SELECT symbol, name, currency, price, range_52w, quoted_at FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY quoted_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST,
                 currency DESC NULLS LAST, range_52w DESC NULLS LAST) = 1
)
SELECT * FROM bronze_quotes b WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.symbol = b.symbol)
UNION ALL
SELECT * FROM src
