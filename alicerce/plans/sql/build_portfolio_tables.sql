SELECT table_name, count(*) AS row_count, sum(qtd_propostas)::BIGINT AS qtd_propostas,
       round(sum(vgv_total_mm), 2) AS vgv_total_mm
FROM (
    SELECT 'analytics_carteira_cenario', qtd_propostas, vgv_total_mm FROM portfolio_by_scenario
    UNION ALL
    SELECT 'analytics_carteira_regiao', qtd_propostas, vgv_total_mm FROM portfolio_by_region
    UNION ALL
    SELECT 'analytics_carteira_padrao', qtd_propostas, vgv_total_mm FROM portfolio_by_standard
    UNION ALL
    SELECT 'analytics_pipeline_mensal', qtd_propostas, vgv_total_mm FROM monthly_origination
) AS stored (table_name)
GROUP BY table_name
