WITH stamps AS (
    SELECT series_code, list(DISTINCT extraction_timestamp ORDER BY extraction_timestamp DESC) AS s
    FROM series_snapshots GROUP BY series_code HAVING len(s) > 1
), newer AS (
    SELECT * FROM stamped_values JOIN stamps USING (series_code) WHERE extraction_timestamp = s[1]
), older AS (
    SELECT * FROM stamped_values JOIN stamps USING (series_code) WHERE extraction_timestamp = s[2]
)
SELECT series_code, reference_date,
       CASE WHEN older.value IS NULL THEN 'added'
            WHEN newer.value IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       older.value AS old_value, newer.value AS new_value
FROM newer FULL JOIN older USING (series_code, reference_date)
WHERE older.value IS DISTINCT FROM newer.value
