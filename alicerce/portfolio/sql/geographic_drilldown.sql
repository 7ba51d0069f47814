SELECT (3 - grouping(regiao_incc) - grouping(uf_obra) - grouping(cidade_obra))::INT AS depth,
       regiao_incc, uf_obra, cidade_obra,
       count(*) AS proposal_count, count(DISTINCT id_proposta) AS distinct_ids,
       sum(vgv) AS vgv_total, sum(loan) AS loan_total,
       sum(margem_inicial) / sum(vgv) FILTER (margem_inicial IS NOT NULL) AS weighted_margin
FROM proposal_figures
GROUP BY ROLLUP (regiao_incc, uf_obra, cidade_obra)
