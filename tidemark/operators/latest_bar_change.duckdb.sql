-- The newest non-preimage change per (symbol, date) by commit time, then version.
SELECT * FROM bar_changes
WHERE _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
