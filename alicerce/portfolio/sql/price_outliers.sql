WITH priced AS (
    SELECT id_proposta, cidade_obra, padrao_acabamento, vgv / area_construida_m2 AS price_m2,
           median(price_m2) OVER (PARTITION BY cidade_obra, padrao_acabamento) AS peer_median
    FROM processed_proposals
    WHERE area_construida_m2 > 0 AND cidade_obra IS NOT NULL AND padrao_acabamento IS NOT NULL
)
SELECT *, 0.6745 * (price_m2 - peer_median)
              / nullif(median(abs(price_m2 - peer_median)) OVER peers, 0) AS robust_z
FROM priced
WINDOW peers AS (PARTITION BY cidade_obra, padrao_acabamento)
QUALIFY count(*) OVER peers >= 10 AND abs(robust_z) > 3.5
