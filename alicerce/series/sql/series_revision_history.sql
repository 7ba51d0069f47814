SELECT series_code, reference_date, extraction_timestamp,
       lag(extraction_timestamp) OVER fetches AS previous_stamp,
       lag(value) OVER fetches AS old_value, value AS new_value
FROM stamped_values
WINDOW fetches AS (PARTITION BY series_code, reference_date ORDER BY extraction_timestamp)
QUALIFY old_value <> new_value
