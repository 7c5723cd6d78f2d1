-- The bar change log with all before July 2024 replaced by the state it led to.
SELECT * FROM bar_changes WHERE _commit_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
UNION ALL
SELECT * REPLACE ('insert' AS _change_type) FROM (
    SELECT * FROM bar_changes
    WHERE _change_type <> 'update_preimage' AND _commit_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
) WHERE _change_type <> 'delete'
