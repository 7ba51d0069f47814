SELECT series_code, extraction_timestamp, name AS series_name, body AS payload,
       strptime(left(extraction_timestamp, 6), '%Y%m')::DATE AS extraction_month
FROM judged_responses JOIN series_config ON code = series_code
WHERE outcome = 'good'
