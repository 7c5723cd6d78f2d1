-- The bar table right after the median commit (lower middle, in
-- (timestamp, version) order) rebuilt from its change log.
WITH commits AS (
    SELECT DISTINCT _commit_timestamp AS ts, _commit_version AS v FROM bar_changes
), ranked AS (
    SELECT ts, v, row_number() OVER (ORDER BY ts, v) AS rn, count(*) OVER () AS n FROM commits
), mid AS (
    SELECT ts, v FROM ranked WHERE rn = (n + 1) // 2
)
SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT b.* FROM bar_changes b, mid
    WHERE b._change_type <> 'update_preimage'
      AND (b._commit_timestamp < mid.ts OR (b._commit_timestamp = mid.ts AND b._commit_version <= mid.v))
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
) WHERE _change_type <> 'delete'
