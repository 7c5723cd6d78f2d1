-- Landing quotes with symbol and currency trimmed and upper-cased, name
-- trimmed, identical rows once, and the first failing rule as reason.
WITH c AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
           price, range_52w, quoted_at
    FROM quotes
)
SELECT *,
       CASE WHEN price IS NULL THEN 'no_price'
            WHEN price <= 0 THEN 'bad_price'
            WHEN quoted_at IS NULL THEN 'no_time'
       END AS reason
FROM c
