-- The readable rows of the newest snapshots.
SELECT reference_date, series_code, series_name, value, source, frequency
FROM newest_snapshot_rows
WHERE NOT bad_date AND NOT bad_value
