WITH files AS (
    SELECT series_code, series_name, extraction_timestamp AS stamp, file_modified_at, count(*) AS n
    FROM series_snapshots GROUP BY ALL
)
SELECT code AS series_code,
       count(stamp) AS snapshot_count,
       first(stamp ORDER BY file_modified_at DESC, stamp DESC) AS stamp_by_file_time,
       coalesce(first(n ORDER BY file_modified_at DESC, stamp DESC), 0) AS row_count,
       max(stamp) AS greatest_stamp,
       stamp_by_file_time = greatest_stamp AS rules_agree
FROM series_config LEFT JOIN files ON code = series_code AND name = series_name
GROUP BY code
