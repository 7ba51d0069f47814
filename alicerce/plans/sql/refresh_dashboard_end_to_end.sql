SELECT 'scenario_distribution' AS chart, cenario_viabilidade AS label,
       qtd_propostas::DOUBLE AS value
FROM portfolio_by_scenario
UNION ALL
SELECT 'margin_by_scenario', cenario_viabilidade, margem_media_pct FROM portfolio_by_scenario
UNION ALL
SELECT 'vgv_by_region', regiao_incc, vgv_total_mm FROM portfolio_by_region
UNION ALL
SELECT 'cumulative_vgv', strftime(mes_proposta, '%Y-%m'), vgv_acumulado_mm FROM monthly_origination
