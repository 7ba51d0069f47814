SELECT reference_date, series_code, series_name, value, source, frequency, extraction_timestamp
FROM response_records
WHERE is_newest AND readable
