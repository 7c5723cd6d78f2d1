-- The bar table at 2024-09-30 23:59:59 UTC rebuilt from its change log.
SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT * FROM bar_changes
    WHERE _change_type <> 'update_preimage' AND _commit_timestamp <= TIMESTAMPTZ '2024-09-30 23:59:59+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
) WHERE _change_type <> 'delete'
