-- The newest landing quote per symbol: greatest quoted_at, then price,
-- name, currency and range, NULL lowest.
SELECT symbol, name, currency, price, range_52w, quoted_at FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY quoted_at DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST,
             currency DESC NULLS LAST, range_52w DESC NULLS LAST) = 1
