-- Each sector's daily index: the chained mean of its symbols' price ratios, from 100.
WITH c AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, date, open, high, low, close, volume, fetched_at FROM bars
), v AS (
    SELECT * FROM c
    WHERE close > 0 AND NOT coalesce(volume < 0, false)
      AND NOT coalesce(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                       AND (low > least(open, close) OR high < greatest(open, close)), false)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, close DESC, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), r AS (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ratio FROM v
), d AS (
    SELECT sector, date, count(ratio) AS symbols, avg(ratio) AS mean FROM r LEFT JOIN listings USING (symbol) GROUP BY sector, date
)
SELECT sector, date, symbols, 100 * product(coalesce(mean, 1)) OVER (PARTITION BY sector ORDER BY date) AS level FROM d
