SELECT series_code,
       lag(reference_date) OVER (PARTITION BY series_code ORDER BY reference_date) AS last_before,
       reference_date AS first_after,
       (first_after - last_before)::INT AS days_apart
FROM series_days
QUALIFY if(frequency = 'daily', days_apart > 5, datediff('month', last_before, first_after) > 1)
