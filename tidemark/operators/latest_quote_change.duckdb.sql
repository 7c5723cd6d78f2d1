-- The newest non-preimage change per symbol by commit time, then version.
SELECT * FROM quote_changes
WHERE _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, name DESC NULLS LAST, currency DESC NULLS LAST, price DESC NULLS LAST, range_52w DESC NULLS LAST, quoted_at DESC NULLS LAST) = 1
