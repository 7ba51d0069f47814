-- Each distinct response with its outcome.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM series_payloads
)
SELECT series_code, extraction_timestamp, body,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            WHEN json_array_length(body) = 0 THEN 'empty'
            WHEN list_distinct(json_type(body, '$[*]')) = ['OBJECT'] THEN 'good'
            ELSE 'malformed' END AS outcome
FROM parsed
