SELECT series_code, reference_date, arg_max(value, extraction_timestamp) AS value,
       min(extraction_timestamp) AS first_stamp, max(extraction_timestamp) AS last_stamp
FROM stamped_values
GROUP BY ALL
