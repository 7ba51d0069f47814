SELECT regiao_incc,
       (date_trunc('month', data_inicio_obra) + to_months(elapsed))::DATE AS reference_month,
       count(*) AS active_count, sum(coalesce(loan, 0)) AS committed_loans,
       sum(coalesce(loan, 0) / prazo_obra_meses) AS monthly_payout
FROM (SELECT *, unnest(range(prazo_obra_meses))::INT AS elapsed FROM proposal_figures)
GROUP BY ALL
