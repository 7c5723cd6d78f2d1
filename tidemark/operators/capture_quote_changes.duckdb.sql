-- Row changes that turn bronze quotes (distinct rows) into the newest landing quote per symbol.
WITH b AS (SELECT DISTINCT * FROM bronze_quotes),
a AS (
    SELECT symbol, name, currency, price, range_52w, quoted_at FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY quoted_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST,
                 currency DESC NULLS LAST, range_52w DESC NULLS LAST) = 1
),
differs AS (
    SELECT b.* FROM b JOIN a ON a.symbol = b.symbol
    WHERE b.name IS DISTINCT FROM a.name OR b.currency IS DISTINCT FROM a.currency OR b.price IS DISTINCT FROM a.price
       OR b.range_52w IS DISTINCT FROM a.range_52w OR b.quoted_at IS DISTINCT FROM a.quoted_at
)
SELECT a.*, 'insert' AS _change_type FROM a WHERE a.symbol NOT IN (SELECT symbol FROM b)
UNION ALL
SELECT b.*, 'delete' FROM b WHERE b.symbol NOT IN (SELECT symbol FROM a)
UNION ALL
SELECT d.*, 'update_preimage' FROM differs d
UNION ALL
SELECT a.*, 'update_postimage' FROM a WHERE a.symbol IN (SELECT symbol FROM differs)
