WITH fetches AS (
    SELECT *, max(if(outcome = 'good', extraction_timestamp, NULL))
                  OVER (PARTITION BY series_code) AS last_good_stamp
    FROM judged_responses
)
SELECT series_code,
       count(*) FILTER (outcome = 'no_answer') AS no_answer_count,
       count(*) FILTER (outcome = 'http_error') AS http_error_count,
       count(*) FILTER (outcome = 'empty') AS empty_count,
       count(*) FILTER (outcome = 'good') AS good_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count,
       last_good_stamp,
       count(*) FILTER (extraction_timestamp > coalesce(last_good_stamp, '')) AS failures_since
FROM fetches
GROUP BY ALL
