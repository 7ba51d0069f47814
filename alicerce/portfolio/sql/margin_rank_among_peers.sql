SELECT id_proposta, cidade_obra, margem_pct_vgv,
       count(margem_pct_vgv) OVER (PARTITION BY cidade_obra) AS peer_count,
       CASE WHEN margem_pct_vgv IS NOT NULL THEN cume_dist() OVER (
           PARTITION BY cidade_obra, margem_pct_vgv IS NULL ORDER BY margem_pct_vgv)
       END AS share_at_or_below
FROM processed_proposals
