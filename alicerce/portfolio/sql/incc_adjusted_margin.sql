WITH regional AS (
    SELECT regiao_incc, reference_month, arg_max(variation_percent, published_on) AS regional_rate
    FROM regional_incc WHERE variation_percent IS NOT NULL GROUP BY ALL
), budget_months AS (
    SELECT *, (mes_proposta + to_months(unnest(
               list_append(range(datediff('month', data_proposta, data_conclusao_obra)), NULL)
           )::INT + 1))::DATE AS reference_month
    FROM (SELECT *, row_number() OVER () AS row_no FROM proposal_figures)
)
SELECT id_proposta, count(regional_rate) AS regional_months,
       count(rate) FILTER (regional_rate IS NULL) AS national_months,
       custo_construcao * product(1 + coalesce(regional_rate, rate, 0) / 100) AS adjusted_cost,
       margem_inicial + custo_construcao - adjusted_cost AS adjusted_margin
FROM budget_months
LEFT JOIN regional USING (regiao_incc, reference_month)
LEFT JOIN (SELECT * FROM series_months WHERE series_code = 192) USING (reference_month)
GROUP BY row_no, id_proposta, custo_construcao, margem_inicial
