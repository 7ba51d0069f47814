SELECT series_code, extraction_timestamp, data, valor,
       CASE WHEN bad_date AND bad_value THEN 'both' WHEN bad_date THEN 'date' ELSE 'value' END
           AS reason
FROM typed_snapshots
WHERE bad_date OR bad_value
