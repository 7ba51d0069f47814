SELECT padrao_acabamento, cenario_viabilidade, count(*) AS qtd_propostas,
       round(sum(vgv) / 1e6, 2) AS vgv_total_mm,
       round(avg(area_construida_m2)) AS area_media_m2,
       round(avg(qtd_unidades)) AS unidades_medias,
       round(avg(total_pavimentos * 10)) / 10 AS pavimentos_medios,
       round(avg(vgv / nullif(qtd_unidades, 0)) / 100) / 10 AS ticket_medio_unidade_mil,
       round(avg(margin_bp)) / 100 AS margem_media_pct,
       round(avg(coverage_bp) / 10) / 1000 AS cobertura_media,
       round(avg(ltv_bp) / 10) / 10 AS ltv_medio_pct,
       round(avg(prazo_obra_meses * 10)) / 10 AS prazo_medio_meses
FROM proposal_figures
GROUP BY padrao_acabamento, cenario_viabilidade
ORDER BY padrao_acabamento, margem_media_pct DESC, cenario_viabilidade
