SELECT cenario_viabilidade, count(*) AS qtd_propostas,
       round(count(*) * 1000 / sum(count(*)) OVER ()) / 10 AS pct_carteira,
       round(sum(vgv) / 1e6, 2) AS vgv_total_mm,
       round(avg(vgv) / 1e4) / 100 AS vgv_medio_mm,
       round(sum(custo_construcao) / 1e6, 2) AS custo_construcao_total_mm,
       round(sum(loan) / 1e6, 2) AS financiamento_total_mm,
       round(avg(margin_bp)) / 100 AS margem_media_pct,
       round(min(margem_pct_vgv) * 100, 2) AS margem_minima_pct,
       round(max(margem_pct_vgv) * 100, 2) AS margem_maxima_pct,
       round(avg(coverage_bp) / 10) / 1000 AS cobertura_media,
       round(avg(ltv_bp) / 10) / 10 AS ltv_medio_pct,
       round(avg(prazo_obra_meses * 10)) / 10 AS prazo_medio_meses
FROM proposal_figures
GROUP BY cenario_viabilidade
ORDER BY margem_media_pct DESC, cenario_viabilidade
