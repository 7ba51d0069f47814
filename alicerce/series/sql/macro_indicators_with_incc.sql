SELECT reference_month,
       100 * (max(growth) FILTER (series_code = 11) - 1) AS selic_percent,
       max(rate) FILTER (series_code = 433) AS ipca_percent,
       max(rate) FILTER (series_code = 192) AS incc_percent,
       (1 + selic_percent / 100) / nullif(1 + incc_percent / 100, 0) AS selic_over_incc,
       (1 + incc_percent / 100) / nullif(1 + ipca_percent / 100, 0) AS incc_over_ipca
FROM series_months
WHERE series_code IN (11, 433, 192)
GROUP BY reference_month
