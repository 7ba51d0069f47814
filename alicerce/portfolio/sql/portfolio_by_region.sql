SELECT regiao_incc, count(*) AS qtd_propostas,
       count(DISTINCT uf_obra) AS qtd_ufs, count(DISTINCT cidade_obra) AS qtd_cidades,
       round(sum(vgv) / 1e6, 2) AS vgv_total_mm,
       round(avg(vgv) / 1e4) / 100 AS vgv_medio_mm,
       round(sum(loan) / 1e6, 2) AS financiamento_total_mm,
       round(avg(margin_bp)) / 100 AS margem_media_pct,
       round(avg(coverage_bp) / 10) / 1000 AS cobertura_media,
       round(avg(ltv_bp) / 10) / 10 AS ltv_medio_pct,
       round(avg(prazo_obra_meses * 10)) / 10 AS prazo_medio_meses,
       count(*) FILTER (cenario_viabilidade = 'Inviável') AS qtd_inviaveis,
       count(*) FILTER (cenario_viabilidade = 'Apertado') AS qtd_apertados,
       count(*) FILTER (cenario_viabilidade = 'Viável') AS qtd_viaveis,
       round(qtd_inviaveis * 1000 / qtd_propostas) / 10 AS pct_inviaveis
FROM proposal_figures
GROUP BY regiao_incc
ORDER BY vgv_total_mm DESC, regiao_incc
