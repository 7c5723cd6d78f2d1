-- The prices model over the quote change log, preimages dropped, metadata kept.
SELECT symbol, price,
       CAST(quoted_at AT TIME ZONE 'UTC' AS DATE) AS date,
       strftime(quoted_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time,
       _change_type, _commit_version, _commit_timestamp
FROM quote_changes
WHERE _change_type <> 'update_preimage'
