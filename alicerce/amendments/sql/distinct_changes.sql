-- Each change once, with whether it is an eligible upsert and how far its money is off.
SELECT DISTINCT *,
       (change_type = 'upsert' AND id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0)
           IS TRUE AS eligible,
       custo_terreno + custo_construcao + outras_despesas + imposto_estimado AS costs,
       round(abs(costs + margem_inicial - vgv), 2) AS gap
FROM proposal_updates
