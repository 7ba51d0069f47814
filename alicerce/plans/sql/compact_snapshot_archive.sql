SELECT strptime(left(extraction_timestamp, 6), '%Y%m')::DATE AS extraction_month,
       count(*) AS row_count, count(DISTINCT series_code) AS series_count,
       count(DISTINCT (series_code, extraction_timestamp)) AS snapshot_count,
       count(valor) AS value_count, max(file_modified_at) AS newest_file_time
FROM series_snapshots
GROUP BY ALL
