-- From when to when each version of a symbol's quote was in force.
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
