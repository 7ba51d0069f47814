WITH fetches AS (
    SELECT DISTINCT series_code, extraction_timestamp,
           strptime(extraction_timestamp, '%Y%m%d_%H%M%S')::DATE AS fetched_on
    FROM series_snapshots
), cutoffs AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(fetched_on)), max(fetched_on), INTERVAL 1 MONTH))) AS cutoff
    FROM fetches
), in_force AS (
    SELECT series_code, cutoff, max(extraction_timestamp) AS extraction_timestamp
    FROM fetches JOIN cutoffs ON fetched_on <= cutoff
    GROUP BY ALL
)
SELECT series_code, cutoff, extraction_timestamp,
       max(reference_date) AS latest_date, arg_max(value, reference_date) AS latest_value
FROM in_force LEFT JOIN stamped_values USING (series_code, extraction_timestamp)
GROUP BY ALL
