-- One row per processed proposal and scorecard KPI, with the loan's outcome where known.
SELECT data_proposta, defaulted,
       unnest(['prazo_obra_meses', 'margem_pct_vgv', 'indice_cobertura',
               'ltv_sobre_custo_construcao']) AS kpi,
       unnest([prazo_obra_meses, margem_pct_vgv, indice_cobertura, ltv_sobre_custo_construcao])
           AS value
FROM processed_proposals LEFT JOIN loan_outcomes USING (id_proposta)
