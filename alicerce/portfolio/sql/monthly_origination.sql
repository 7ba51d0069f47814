WITH months AS (
    SELECT mes_proposta, count(*) AS qtd_propostas,
           round(sum(vgv) / 1e6, 2) AS vgv_total_mm,
           round(sum(loan) / 1e6, 2) AS financiamento_total_mm,
           round(avg(margin_bp)) / 100 AS margem_media_pct,
           round(avg(coverage_bp) / 10) / 1000 AS cobertura_media,
           count(*) FILTER (cenario_viabilidade = 'Viável') AS qtd_viaveis,
           count(*) FILTER (cenario_viabilidade = 'Apertado') AS qtd_apertados,
           count(*) FILTER (cenario_viabilidade = 'Inviável') AS qtd_inviaveis
    FROM proposal_figures
    GROUP BY mes_proposta
)
SELECT *, round(sum(vgv_total_mm) OVER (ORDER BY mes_proposta NULLS LAST), 2) AS vgv_acumulado_mm
FROM months
ORDER BY mes_proposta NULLS LAST
