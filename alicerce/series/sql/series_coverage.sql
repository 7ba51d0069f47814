SELECT w.series_code, start_date, end_date,
       count(o.series_code) AS observation_count, observation_count = 0 AS is_missing,
       min(reference_date) AS first_date, max(reference_date) AS last_date,
       (end_date - last_date)::INT AS days_behind
FROM series_windows w LEFT JOIN observations o ON w.series_code = o.series_code
GROUP BY w.series_code, start_date, end_date
