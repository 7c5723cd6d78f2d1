-- Fields of the accepted answers by month and type, with those that appeared or vanished.
WITH r AS (
    SELECT DISTINCT * FROM responses
), j AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc FROM r
), a AS (
    SELECT response_id, CAST(date_trunc('month', requested_at AT TIME ZONE 'UTC') AS DATE) AS month, json_extract(doc, '$.results[0]') AS quote
    FROM j WHERE status = 200 AND coalesce(json_type(doc, '$.results[0].symbol'), 'NULL') <> 'NULL'
), bars AS (
    SELECT response_id, month, unnest(CAST(json_extract(quote, '$.historicalDataPrice') AS JSON[])) AS bar
    FROM a WHERE json_type(quote, '$.historicalDataPrice') = 'ARRAY'
), keys AS (
    SELECT response_id, month, '' AS prefix, quote AS o, unnest(json_keys(quote)) AS k FROM a
    UNION ALL
    SELECT response_id, month, 'historicalDataPrice.', bar, unnest(json_keys(bar)) FROM bars WHERE json_type(bar) = 'OBJECT'
), found AS (
    SELECT DISTINCT response_id, month, prefix || k AS field,
        CASE json_type(o, '$."' || k || '"') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type
    FROM keys
), counts AS (
    SELECT month, field, type, count(*) AS responses FROM found GROUP BY ALL
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM counts)
)
SELECT c.month, c.field, c.type, c.responses, CASE WHEN m.before IS NOT NULL AND p.month IS NULL THEN 'appeared' END AS change
FROM counts c JOIN months m USING (month) LEFT JOIN counts p ON p.month = m.before AND p.field = c.field AND p.type = c.type
UNION ALL
SELECT m.month, p.field, p.type, 0, 'vanished'
FROM months m JOIN counts p ON p.month = m.before
WHERE NOT EXISTS (FROM counts c WHERE c.month = m.month AND c.field = p.field AND c.type = p.type)
