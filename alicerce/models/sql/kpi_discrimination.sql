-- The area under the curve comes from the Mann-Whitney rank sum.
WITH ranked AS (
    SELECT kpi, defaulted,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           sum(defaulted) OVER rising / nullif(sum(defaulted) OVER whole, 0) AS bad_so_far,
           sum(1 - defaulted) OVER rising / nullif(sum(1 - defaulted) OVER whole, 0) AS good_so_far
    FROM kpi_values
    WHERE defaulted IS NOT NULL AND value IS NOT NULL
    WINDOW whole AS (PARTITION BY kpi), rising AS (PARTITION BY kpi ORDER BY value)
)
SELECT kpi, count(*) FILTER (defaulted = 0) AS good_count,
       count(*) FILTER (defaulted = 1) AS bad_count,
       (sum(mid_rank * defaulted) - bad_count * (bad_count + 1) / 2)
           / nullif(bad_count * good_count, 0) AS auc,
       max(abs(bad_so_far - good_so_far)) AS ks
FROM (VALUES ('prazo_obra_meses'), ('margem_pct_vgv'), ('indice_cobertura'),
             ('ltv_sobre_custo_construcao')) AS kpis (kpi)
LEFT JOIN ranked USING (kpi)
GROUP BY kpi
