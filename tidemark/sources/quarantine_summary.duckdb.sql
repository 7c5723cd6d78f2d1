-- Rejected responses (one per response_id) per UTC request day and first failing reason.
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
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS responses
FROM c WHERE reason IS NOT NULL
GROUP BY ALL
ORDER BY day, reason
