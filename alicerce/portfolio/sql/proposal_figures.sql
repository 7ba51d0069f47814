-- The processed proposals with short names for what the reports add up. Ratios are in whole basis
-- points, whose means are exact at a half.
SELECT *, date_trunc('month', data_proposta)::DATE AS mes_proposta,
       valor_financiamento_pretendido AS loan,
       round(margem_pct_vgv * 1e4) AS margin_bp,
       round(indice_cobertura * 1e4) AS coverage_bp,
       round(ltv_sobre_custo_construcao * 1e4) AS ltv_bp
FROM processed_proposals
