SELECT series_code, date_trunc('month', reference_date)::DATE AS reference_month,
       count(value) AS value_count, 100 * (product(1 + value / 100) - 1) AS monthly_percent
FROM observations
WHERE frequency = 'daily' AND reference_date IS NOT NULL
GROUP BY ALL
