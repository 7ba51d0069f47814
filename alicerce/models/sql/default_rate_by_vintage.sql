SELECT * EXCLUDE (middle, half_width),
       middle - half_width AS rate_low, middle + half_width AS rate_high
FROM (
    SELECT date_trunc('quarter', data_proposta)::DATE AS vintage, cenario_viabilidade,
           count(*) AS loans, count(*) FILTER (defaulted = 1) AS defaults,
           defaults / loans AS default_rate,
           (default_rate + 1.96 ^ 2 / (2 * loans)) / (1 + 1.96 ^ 2 / loans) AS middle,
           1.96 * sqrt(default_rate * (1 - default_rate) / loans + (1.96 / (2 * loans)) ^ 2)
               / (1 + 1.96 ^ 2 / loans) AS half_width
    FROM processed_proposals JOIN loan_outcomes USING (id_proposta)
    WHERE defaulted IS NOT NULL
    GROUP BY vintage, cenario_viabilidade
)
