-- Each series' mean value on each date that has one.
SELECT series_code, frequency, reference_date, avg(value) AS value
FROM observations
WHERE reference_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
