WITH months AS (
    SELECT date_trunc('month', reference_date)::DATE AS reference_month,
           100 * (product(1 + value / 100) FILTER (series_code = 11) - 1) AS s,
           avg(value) FILTER (series_code = 433) AS i
    FROM upsert_series_observations
    GROUP BY ALL
)
SELECT reference_month, round(s, 6) AS selic_monthly_accumulated_percent,
       round(i, 6) + 0 AS ipca_monthly_percent,
       round(100 * ((1 + s / 100) / nullif(1 + i / 100, 0) - 1), 6) AS real_interest_proxy_percent
FROM months
WHERE s IS NOT NULL AND i IS NOT NULL
