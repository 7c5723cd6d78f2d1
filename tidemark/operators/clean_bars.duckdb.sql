-- Bar deliveries with symbols trimmed and upper-cased, identical rows once,
-- and the first failing validation rule as reason.
WITH c AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, date, open, high, low, close, volume, fetched_at FROM bars
)
SELECT *,
       CASE WHEN close IS NULL THEN 'no_close'
            WHEN close <= 0 THEN 'bad_close'
            WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                 AND (low > least(open, close) OR high < greatest(open, close)) THEN 'bad_range'
            WHEN volume < 0 THEN 'bad_volume'
       END AS reason
FROM c
