SELECT m.series_code, m.reference_month, m.rate AS monthly_percent,
       CASE WHEN count(*) FILTER (year(p.reference_month) = year(m.reference_month))
                 = month(m.reference_month)
            THEN product(1 + p.rate / 100)
                 FILTER (year(p.reference_month) = year(m.reference_month))
       END AS year_to_date_factor,
       CASE WHEN count(*) = 12 THEN product(1 + p.rate / 100) END AS twelve_month_factor
FROM series_months m
JOIN series_months p ON p.series_code = m.series_code
    AND datediff('month', p.reference_month, m.reference_month) BETWEEN 0 AND 11
WHERE m.frequency = 'monthly'
GROUP BY m.series_code, m.reference_month, m.rate
