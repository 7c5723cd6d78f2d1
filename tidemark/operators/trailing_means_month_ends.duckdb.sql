-- The trailing-means report at each month end of 2024: closes dated from
-- as_of - N through as_of, for symbols with a row on or before as_of.
WITH ends AS (
    SELECT CAST(last_day(make_date(2024, m, 1)) AS DATE) AS as_of FROM range(1, 13) t(m)
), c AS (
    SELECT symbol, date, CAST(round(close * 1000000) AS HUGEINT) AS micros FROM bronze_bars
), keys AS (
    SELECT e.as_of, f.symbol FROM ends e JOIN (SELECT symbol, min(date) AS first FROM c GROUP BY symbol) f ON f.first <= e.as_of
), s AS (
    SELECT e.as_of, c.symbol,
           sum(micros) FILTER (WHERE c.date >= e.as_of - 90) AS s90, count(micros) FILTER (WHERE c.date >= e.as_of - 90) AS n90,
           sum(micros) FILTER (WHERE c.date >= e.as_of - 30) AS s30, count(micros) FILTER (WHERE c.date >= e.as_of - 30) AS n30,
           sum(micros) FILTER (WHERE c.date >= e.as_of - 7) AS s7, count(micros) FILTER (WHERE c.date >= e.as_of - 7) AS n7
    FROM ends e JOIN c ON c.date <= e.as_of AND c.date >= e.as_of - 90
    GROUP BY e.as_of, c.symbol
)
SELECT k.as_of, k.symbol,
       CAST(CASE WHEN n90 > 0 THEN sign(s90) * ((2 * abs(s90) + n90 * 10000) // (2 * n90 * 10000)) END AS DOUBLE) / 100 AS mean_90d,
       CAST(CASE WHEN n30 > 0 THEN sign(s30) * ((2 * abs(s30) + n30 * 10000) // (2 * n30 * 10000)) END AS DOUBLE) / 100 AS mean_30d,
       CAST(CASE WHEN n7 > 0 THEN sign(s7) * ((2 * abs(s7) + n7 * 10000) // (2 * n7 * 10000)) END AS DOUBLE) / 100 AS mean_7d
FROM keys k LEFT JOIN s ON s.as_of = k.as_of AND s.symbol = k.symbol
ORDER BY k.as_of, k.symbol
