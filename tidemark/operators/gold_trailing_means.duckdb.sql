-- Mean close per symbol over the trailing 90, 30 and 7 days (inclusive
-- cutoffs from 2024-11-27, no upper bound), exact and rounded half away
-- from zero to cents. Prices are whole millionths; cents come from integer
-- division, so no binary rounding is involved.
WITH c AS (
    SELECT symbol, date, CAST(round(close * 1000000) AS HUGEINT) AS micros FROM bronze_bars
), s AS (
    SELECT symbol,
           sum(micros) FILTER (WHERE date >= DATE '2024-11-27' - 90) AS s90,
           count(micros) FILTER (WHERE date >= DATE '2024-11-27' - 90) AS n90,
           sum(micros) FILTER (WHERE date >= DATE '2024-11-27' - 30) AS s30,
           count(micros) FILTER (WHERE date >= DATE '2024-11-27' - 30) AS n30,
           sum(micros) FILTER (WHERE date >= DATE '2024-11-27' - 7) AS s7,
           count(micros) FILTER (WHERE date >= DATE '2024-11-27' - 7) AS n7
    FROM c GROUP BY symbol
)
SELECT symbol,
       CAST(CASE WHEN n90 > 0 THEN sign(s90) * ((2 * abs(s90) + n90 * 10000) // (2 * n90 * 10000)) END AS DOUBLE) / 100 AS mean_90d,
       CAST(CASE WHEN n30 > 0 THEN sign(s30) * ((2 * abs(s30) + n30 * 10000) // (2 * n30 * 10000)) END AS DOUBLE) / 100 AS mean_30d,
       CAST(CASE WHEN n7 > 0 THEN sign(s7) * ((2 * abs(s7) + n7 * 10000) // (2 * n7 * 10000)) END AS DOUBLE) / 100 AS mean_7d
FROM s
ORDER BY symbol
