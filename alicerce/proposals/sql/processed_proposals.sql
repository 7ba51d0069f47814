-- The eligible proposals with their five KPIs.
SELECT * EXCLUDE (costs),
       round(costs, 2) AS custo_total,
       datediff('month', data_inicio_obra, data_conclusao_obra) AS prazo_obra_meses,
       round(margem_inicial / vgv, 4) + 0 AS margem_pct_vgv,
       round(vgv / nullif(costs, 0), 4) AS indice_cobertura,
       round(valor_financiamento_pretendido / custo_construcao, 4) AS ltv_sobre_custo_construcao
FROM (
    SELECT *, custo_terreno + custo_construcao + outras_despesas + imposto_estimado AS costs
    FROM typed_proposals
)
WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
