-- The value that each fetch gave each date, over all snapshots.
SELECT series_code, reference_date, extraction_timestamp, max(value) AS value
FROM typed_snapshots
WHERE reference_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
