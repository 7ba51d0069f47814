SELECT series_code, reference_date, count(*) AS total_rows, count(DISTINCT value) AS distinct_values
FROM observations
GROUP BY ALL
HAVING total_rows > 1
