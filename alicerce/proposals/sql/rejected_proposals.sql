SELECT id_proposta, data_proposta, vgv, custo_construcao,
       id_proposta IS NULL AS missing_id,
       coalesce(vgv, 0) <= 0 AS bad_vgv,
       coalesce(custo_construcao, 0) <= 0 AS bad_construction_cost
FROM typed_proposals
WHERE missing_id OR bad_vgv OR bad_construction_cost
