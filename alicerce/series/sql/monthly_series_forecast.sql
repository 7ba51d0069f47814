WITH fits AS (
    SELECT m.series_code, count(p.rate) AS pair_count,
           regr_slope(m.rate, p.rate) AS b, regr_intercept(m.rate, p.rate) AS a,
           count(DISTINCT round(p.rate, 12)) > 1 AND abs(round(b, 12)) < 1 AS settles,
           avg(m.rate) AS mean_rate,
           max(m.reference_month) AS last_month, arg_max(m.rate, m.reference_month) AS last_rate
    FROM series_months m
    LEFT JOIN series_months p ON p.series_code = m.series_code
        AND datediff('month', p.reference_month, m.reference_month) = 1
    WHERE m.frequency = 'monthly'
    GROUP BY m.series_code
    HAVING pair_count >= 12
)
SELECT series_code, (last_month + to_months(h))::DATE AS forecast_month, pair_count,
       if(settles, a * (1 - b ^ h) / (1 - b) + b ^ h * last_rate, mean_rate) AS forecast_percent
FROM (SELECT *, unnest(range(1, 13))::INT AS h FROM fits)
