-- Silver prices over bronze quotes after the whole quote change log.
WITH d AS (
    SELECT * FROM quote_changes WHERE _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, name DESC NULLS LAST, currency DESC NULLS LAST, price DESC NULLS LAST, range_52w DESC NULLS LAST, quoted_at DESC NULLS LAST) = 1
), synced AS (
    SELECT * FROM bronze_quotes t WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = t.symbol)
    UNION ALL
    SELECT symbol, name, currency, price, range_52w, quoted_at FROM d WHERE _change_type <> 'delete'
)
SELECT symbol, price,
       CAST(quoted_at AT TIME ZONE 'UTC' AS DATE) AS date,
       strftime(quoted_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time
FROM synced
