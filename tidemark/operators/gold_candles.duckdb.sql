-- Weekly and monthly candles of the newest valid delivery of each bar.
WITH c AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, date, open, high, low, close, volume, fetched_at FROM bars
), v AS (
    SELECT * FROM c
    WHERE close > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                       AND (low > least(open, close) OR high < greatest(open, close)), false)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, close DESC, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), p AS (
    SELECT 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS first_day, * FROM v
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM v
)
SELECT symbol, period, first_day,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM p GROUP BY ALL
