SELECT update_id, id_proposta, changed_at,
       CASE WHEN eligible THEN round(valor_financiamento_pretendido / custo_construcao, 4)
       END AS ltv,
       lag(ltv) OVER (PARTITION BY id_proposta ORDER BY changed_at, update_id) AS previous_ltv
FROM distinct_changes
WHERE id_proposta IS NOT NULL
QUALIFY ltv > 0.8 AND coalesce(previous_ltv, 0) <= 0.8
