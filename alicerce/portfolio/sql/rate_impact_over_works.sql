WITH factors AS (
    SELECT reference_month, s.growth AS interest, 1 + i.rate / 100 AS inflation
    FROM series_months s JOIN series_months i USING (reference_month)
    WHERE s.series_code = 11 AND i.series_code = 433
)
SELECT id_proposta, count(reference_month) AS covered_months,
       coalesce(product(interest), 1) AS selic_factor,
       coalesce(product(inflation), 1) AS ipca_factor,
       loan * (selic_factor - 1) AS interest_cost,
       (margem_inicial - interest_cost) / nullif(ipca_factor, 0) AS real_margin
FROM (SELECT *, row_number() OVER () AS row_no FROM proposal_figures)
LEFT JOIN factors ON reference_month >= date_trunc('month', data_inicio_obra)
                 AND reference_month < date_trunc('month', data_conclusao_obra)
GROUP BY row_no, id_proposta, loan, margem_inicial
