SELECT cenario_viabilidade,
       CASE WHEN margem_pct_vgv < 0 THEN 'Inviável'
            WHEN margem_pct_vgv < 0.15 THEN 'Apertado'
            WHEN margem_pct_vgv IS NOT NULL THEN 'Viável' END AS implied_scenario,
       count(*) AS proposal_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cenario_viabilidade) AS label_share,
       median(margem_pct_vgv) AS median_margin
FROM processed_proposals
GROUP BY cenario_viabilidade, implied_scenario
