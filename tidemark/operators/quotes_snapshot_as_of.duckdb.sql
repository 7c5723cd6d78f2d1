-- The quote table at 2024-06-30 23:59:59 UTC rebuilt from its change log.
SELECT symbol, name, currency, price, range_52w, quoted_at FROM (
    SELECT * FROM quote_changes
    WHERE _change_type <> 'update_preimage' AND _commit_timestamp <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, name DESC NULLS LAST, currency DESC NULLS LAST, price DESC NULLS LAST, range_52w DESC NULLS LAST, quoted_at DESC NULLS LAST) = 1
) WHERE _change_type <> 'delete'
