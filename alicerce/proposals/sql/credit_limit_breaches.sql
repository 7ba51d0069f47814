SELECT id_proposta, ltv_sobre_custo_construcao, indice_cobertura,
       (ltv_sobre_custo_construcao > 0.8) IS TRUE AS ltv_breach,
       (indice_cobertura <= 1) IS TRUE AS coverage_breach,
       if(ltv_breach, valor_financiamento_pretendido - 0.8 * custo_construcao, 0) AS excess_loan
FROM processed_proposals
WHERE ltv_breach OR coverage_breach
