SELECT date_trunc('month', data_proposta)::DATE AS mes_proposta,
       count(*) AS proposal_count, sum(vgv) AS vgv_total,
       sum(coalesce(valor_financiamento_pretendido, 0)) AS loan_total,
       sum(vgv_total) OVER (ORDER BY mes_proposta NULLS LAST) AS cumulative_vgv
FROM merge_proposal_updates
WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
GROUP BY mes_proposta
