-- The closes model over the bar change log, preimages dropped, metadata kept.
SELECT symbol, date, close AS price, _change_type, _commit_version, _commit_timestamp
FROM bar_changes
WHERE _change_type <> 'update_preimage'
