WITH months AS (
    SELECT series_code, date_trunc('month', reference_date)::DATE AS reference_month, value
    FROM observations
), interest AS (
    SELECT reference_month, 100 * (product(1 + value / 100) - 1) AS s
    FROM months WHERE series_code = 11 GROUP BY ALL
)
SELECT reference_month, round(s, 6) AS selic_monthly_accumulated_percent,
       round(value, 6) + 0 AS ipca_monthly_percent,
       round(100 * ((1 + s / 100) / nullif(1 + value / 100, 0) - 1), 6)
           AS real_interest_proxy_percent
FROM months JOIN interest USING (reference_month)
WHERE series_code = 433
ORDER BY reference_month
