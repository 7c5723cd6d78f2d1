-- After each month of bar changes, the trailing means of the table that all changes so far led to.
WITH months AS (
    SELECT DISTINCT date_trunc('month', _commit_timestamp AT TIME ZONE 'UTC') AS month FROM bar_changes
), held AS (
    SELECT CAST(last_day(CAST(month AS DATE)) AS DATE) AS as_of, symbol, date, CAST(round(close * 1000000) AS HUGEINT) AS micros, _change_type
    FROM months JOIN bar_changes ON date_trunc('month', _commit_timestamp AT TIME ZONE 'UTC') <= month
    WHERE _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY month, symbol, date ORDER BY _commit_timestamp DESC, _commit_version DESC,
        (_change_type = 'delete'), _change_type DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
), s AS (
    SELECT as_of, symbol,
           sum(micros) FILTER (WHERE date >= as_of - 90) AS s90, count(micros) FILTER (WHERE date >= as_of - 90) AS n90,
           sum(micros) FILTER (WHERE date >= as_of - 30) AS s30, count(micros) FILTER (WHERE date >= as_of - 30) AS n30,
           sum(micros) FILTER (WHERE date >= as_of - 7) AS s7, count(micros) FILTER (WHERE date >= as_of - 7) AS n7
    FROM held WHERE _change_type <> 'delete' GROUP BY as_of, symbol
)
SELECT as_of, symbol,
       CAST(CASE WHEN n90 > 0 THEN sign(s90) * ((2 * abs(s90) + n90 * 10000) // (2 * n90 * 10000)) END AS DOUBLE) / 100 AS mean_90d,
       CAST(CASE WHEN n30 > 0 THEN sign(s30) * ((2 * abs(s30) + n30 * 10000) // (2 * n30 * 10000)) END AS DOUBLE) / 100 AS mean_30d,
       CAST(CASE WHEN n7 > 0 THEN sign(s7) * ((2 * abs(s7) + n7 * 10000) // (2 * n7 * 10000)) END AS DOUBLE) / 100 AS mean_7d
FROM s
