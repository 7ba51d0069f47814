SELECT regiao_incc, cenario_viabilidade, count(*) AS proposal_count, sum(vgv) AS vgv_total,
       sum(coalesce(valor_financiamento_pretendido, 0)) AS loan_total
FROM merge_proposal_updates
WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
GROUP BY ALL
