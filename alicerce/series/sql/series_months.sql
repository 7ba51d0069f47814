-- Each series' mean and compounded factor, for the months in which it has a value.
SELECT series_code, frequency, date_trunc('month', reference_date)::DATE AS reference_month,
       avg(value) AS rate, product(1 + value / 100) AS growth
FROM observations
WHERE reference_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
