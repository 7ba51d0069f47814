WITH RECURSIVE links AS (
    SELECT DISTINCT a.id_proposta, b.id_proposta AS other
    FROM proposal_sites a JOIN proposal_sites b USING (site, padrao_acabamento)
    WHERE a.id_proposta <> b.id_proposta
      AND a.area_construida_m2 > 0 AND b.area_construida_m2 > 0
      AND least(a.area_construida_m2, b.area_construida_m2)
          >= 0.98 * greatest(a.area_construida_m2, b.area_construida_m2)
      AND abs(a.data_proposta - b.data_proposta) <= 90
), reachable AS (
    SELECT id_proposta, other FROM links
    UNION
    SELECT r.id_proposta, l.other FROM reachable r JOIN links l ON l.id_proposta = r.other
)
SELECT id_proposta, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY id_proposta
