SELECT s.series_code, datediff('month', i.reference_month, s.reference_month)::INT AS lag_months,
       count(*) AS pair_count,
       CASE WHEN count(DISTINCT round(s.rate, 12)) > 1 AND count(DISTINCT round(i.rate, 12)) > 1
            THEN corr(s.rate, i.rate) END AS correlation
FROM series_months s
JOIN series_months i ON datediff('month', i.reference_month, s.reference_month) BETWEEN 0 AND 3
WHERE s.frequency = 'monthly' AND i.series_code = 433
GROUP BY ALL
HAVING pair_count >= 12
