SELECT changed_at::DATE - days_back::INT AS window_start, regiao_incc,
       count(*) AS submission_count,
       count(*) FILTER (cenario_viabilidade = 'Inviável') AS unviable_count,
       sum(vgv) AS vgv_total, sum(coalesce(valor_financiamento_pretendido, 0)) AS loan_total
FROM (SELECT *, unnest(range(7)) AS days_back FROM distinct_changes WHERE eligible)
GROUP BY ALL
