WITH projects AS (
    SELECT id_proposta, cidade_obra, padrao_acabamento, data_proposta::DATE AS day,
           area_construida_m2 AS area, vgv / area_construida_m2 AS price
    FROM proposals
    WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0 AND area_construida_m2 > 0
      AND data_proposta IS NOT NULL AND cidade_obra IS NOT NULL AND padrao_acabamento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_proposta
        ORDER BY data_proposta DESC, vgv DESC, area DESC, cidade_obra DESC, padrao_acabamento DESC
    ) = 1
), candidates AS (
    SELECT own.id_proposta, other.id_proposta AS comparable_id, other.day,
           greatest(own.area, other.area) / least(own.area, other.area) AS area_ratio,
           own.price AS price_m2, other.price AS comparable_price_m2
    FROM projects own JOIN projects other USING (cidade_obra, padrao_acabamento)
    WHERE own.day - other.day BETWEEN 1 AND 365
)
SELECT id_proposta,
       row_number() OVER (
           PARTITION BY id_proposta ORDER BY area_ratio, day DESC, comparable_id
       )::INT AS comparable_rank,
       comparable_id, area_ratio, price_m2, comparable_price_m2
FROM candidates QUALIFY comparable_rank <= 5
