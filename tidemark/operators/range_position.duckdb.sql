-- Each bronze quote's price as a percentage of its 52-week range "lo - hi",
-- exact and rounded half away from zero to 2 places.
WITH r AS (
    SELECT symbol, price,
           TRY_CAST(trim(split_part(range_52w, ' - ', 1)) AS DECIMAL(18,6)) AS lo,
           TRY_CAST(trim(split_part(range_52w, ' - ', 2)) AS DECIMAL(18,6)) AS hi
    FROM bronze_quotes
), m AS (
    SELECT *, CAST(round(price * 1000000) AS HUGEINT) AS pm,
           CAST(lo * 1000000 AS HUGEINT) AS lm, CAST(hi * 1000000 AS HUGEINT) AS hm
    FROM r
)
SELECT symbol, price, CAST(lo AS DOUBLE) AS low_52w, CAST(hi AS DOUBLE) AS high_52w,
       CAST(CASE WHEN hm - lm <> 0 THEN sign((pm - lm) * 10000) * sign(hm - lm)
                 * ((2 * abs((pm - lm) * 10000) + abs(hm - lm)) // (2 * abs(hm - lm))) END AS DOUBLE) / 100 AS pct_of_range
FROM m
