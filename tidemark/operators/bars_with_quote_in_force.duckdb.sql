-- Every close with the quote version whose period covers the last moment of its UTC day.
SELECT b.symbol, b.date, b.close, q.name, q.currency, q.price AS quote_price, q.range_52w, q.valid_from
FROM bronze_bars b LEFT JOIN (
WITH one AS (
    SELECT * FROM quote_changes WHERE _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY symbol, _commit_version ORDER BY _commit_timestamp DESC,
            (_change_type = 'delete'), _change_type DESC, name DESC NULLS LAST, currency DESC NULLS LAST, price DESC NULLS LAST,
            range_52w DESC NULLS LAST, quoted_at DESC NULLS LAST) = 1
), p AS (
    SELECT *, lead(_commit_timestamp) OVER (PARTITION BY symbol ORDER BY _commit_timestamp, _commit_version) AS valid_to FROM one
)
SELECT symbol, name, currency, price, range_52w, quoted_at, _commit_timestamp AS valid_from, valid_to
FROM p
WHERE _change_type <> 'delete' AND (valid_to IS NULL OR valid_to > _commit_timestamp)
) q ON q.symbol = b.symbol
    AND q.valid_from < CAST(b.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
    AND (q.valid_to IS NULL OR q.valid_to >= CAST(b.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
