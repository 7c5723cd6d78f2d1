-- The deviation report (as of 2024-12-31) over freshly landed quotes and bars.
WITH r AS (
    SELECT DISTINCT * FROM responses
), j AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc FROM r
), c AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'status'
                WHEN doc IS NULL THEN 'malformed'
                WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(doc, '$.results') = 0 THEN 'no_result'
                WHEN coalesce(json_type(doc, '$.results[0].symbol'), 'NULL') = 'NULL' THEN 'no_symbol'
           END AS reason
    FROM j
), parsed AS (
    SELECT response_id, requested_at,
           json_extract_string(doc, '$.results[0].symbol') AS symbol,
           json_extract_string(doc, '$.results[0].shortName') AS name,
           json_extract_string(doc, '$.results[0].currency') AS currency,
           TRY_CAST(json_extract(doc, '$.results[0].regularMarketPrice') AS DOUBLE) AS price,
           json_extract_string(doc, '$.results[0].fiftyTwoWeekRange') AS range_52w,
           TRY_CAST(json_extract_string(doc, '$.results[0].regularMarketTime') AS TIMESTAMPTZ) AS quoted_at,
           list_transform(
               CAST(json_extract(doc, '$.results[0].historicalDataPrice') AS JSON[]),
               lambda b: {'date': TRY_CAST(json_extract_string(b, '$.date') AS BIGINT),
                     'open': TRY_CAST(json_extract(b, '$.open') AS DOUBLE),
                     'high': TRY_CAST(json_extract(b, '$.high') AS DOUBLE),
                     'low': TRY_CAST(json_extract(b, '$.low') AS DOUBLE),
                     'close': TRY_CAST(json_extract(b, '$.close') AS DOUBLE),
                     'volume': TRY_CAST(json_extract(b, '$.volume') AS BIGINT)}) AS bars
    FROM c WHERE reason IS NULL
), flat AS (
    SELECT response_id, requested_at, symbol, unnest(bars) AS b, generate_subscripts(bars, 1) AS pos FROM parsed
), dated AS (
    SELECT response_id, requested_at, pos, symbol,
           CAST(to_timestamp(b.date) AT TIME ZONE 'UTC' AS DATE) AS date,
           b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.volume AS volume
    FROM flat WHERE b.date IS NOT NULL
), q AS (
    SELECT symbol, price FROM parsed
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, response_id DESC) = 1
), b AS (
    SELECT symbol, date, close FROM dated
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at, response_id, pos) = 1
), cl AS (
    SELECT symbol, date, CAST(round(close * 1000000) AS HUGEINT) AS micros FROM b
), s AS (
    SELECT symbol,
           sum(micros) FILTER (WHERE date >= DATE '2024-12-31' - 90) AS s90,
           count(micros) FILTER (WHERE date >= DATE '2024-12-31' - 90) AS n90,
           sum(micros) FILTER (WHERE date >= DATE '2024-12-31' - 30) AS s30,
           count(micros) FILTER (WHERE date >= DATE '2024-12-31' - 30) AS n30,
           sum(micros) FILTER (WHERE date >= DATE '2024-12-31' - 7) AS s7,
           count(micros) FILTER (WHERE date >= DATE '2024-12-31' - 7) AS n7
    FROM cl GROUP BY symbol
), m AS (
    SELECT symbol,
           CASE WHEN n90 > 0 THEN sign(s90) * ((2 * abs(s90) + n90 * 10000) // (2 * n90 * 10000)) END AS m90,
           CASE WHEN n30 > 0 THEN sign(s30) * ((2 * abs(s30) + n30 * 10000) // (2 * n30 * 10000)) END AS m30,
           CASE WHEN n7 > 0 THEN sign(s7) * ((2 * abs(s7) + n7 * 10000) // (2 * n7 * 10000)) END AS m7
    FROM s
), p AS (
    SELECT m.*, q.price, CAST(round(q.price * 1000000) AS HUGEINT) AS pm FROM m JOIN q ON q.symbol = m.symbol
)
SELECT symbol, price,
       CAST(CASE WHEN m7 <> 0 THEN sign(pm - m7 * 10000) * sign(m7) * ((2 * abs(pm - m7 * 10000) + abs(m7)) // (2 * abs(m7))) END AS DOUBLE) / 100 AS pct_7d,
       CAST(CASE WHEN m30 <> 0 THEN sign(pm - m30 * 10000) * sign(m30) * ((2 * abs(pm - m30 * 10000) + abs(m30)) // (2 * abs(m30))) END AS DOUBLE) / 100 AS pct_30d,
       CAST(CASE WHEN m90 <> 0 THEN sign(pm - m90 * 10000) * sign(m90) * ((2 * abs(pm - m90 * 10000) + abs(m90)) // (2 * abs(m90))) END AS DOUBLE) / 100 AS pct_90d
FROM p
ORDER BY symbol
