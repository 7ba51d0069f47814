WITH versions AS (
    SELECT *, CASE WHEN NOT eligible THEN 'ineligible' WHEN gap > 0.1 THEN 'identity_violation'
                   ELSE 'accepted' END AS status
    FROM distinct_changes
    WHERE change_type = 'upsert'
)
SELECT update_id, id_proposta, status, round(costs, 2) AS custo_total,
       datediff('month', data_inicio_obra, data_conclusao_obra) AS prazo_obra_meses,
       round(margem_inicial / vgv, 4) + 0 AS margem_pct_vgv,
       round(vgv / nullif(costs, 0), 4) AS indice_cobertura,
       round(valor_financiamento_pretendido / custo_construcao, 4) AS ltv_sobre_custo_construcao
FROM versions WHERE status = 'accepted'
UNION ALL BY NAME
SELECT update_id, id_proposta, status FROM versions WHERE status <> 'accepted'
