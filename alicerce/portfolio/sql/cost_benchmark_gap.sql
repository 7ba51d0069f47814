SELECT id_proposta, valid_from, custo_m2,
       CASE WHEN area_construida_m2 > 0 THEN custo_m2 * area_construida_m2 END AS benchmark_cost,
       custo_construcao / benchmark_cost AS cost_ratio
FROM processed_proposals p
ASOF LEFT JOIN (SELECT * FROM unit_costs WHERE custo_m2 > 0) c
    ON uf = uf_obra AND c.padrao_acabamento = p.padrao_acabamento AND data_proposta >= valid_from
