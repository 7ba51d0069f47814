WITH binned AS (
    SELECT kpi, date_trunc('quarter', data_proposta)::DATE AS quarter_start,
           year(data_proposta) < 2024 AS early,
           count(*) FILTER (early) OVER (PARTITION BY kpi) AS baseline_size,
           least(9, 10 * (count(*) FILTER (early) OVER (PARTITION BY kpi ORDER BY value)
                          - count(*) FILTER (early) OVER (PARTITION BY kpi, value))
                    // baseline_size) AS bin
    FROM kpi_values
    WHERE data_proposta IS NOT NULL AND value IS NOT NULL
    QUALIFY baseline_size > 0
), grid AS (
    SELECT kpi, quarter_start, baseline_size, count(*) AS value_count, unnest(range(10)) AS bin
    FROM binned GROUP BY kpi, quarter_start, baseline_size
), shares AS (
    SELECT kpi, quarter_start, value_count,
           (coalesce(in_quarter, 0) + 0.5) / (value_count + 5) AS q,
           (coalesce(in_baseline, 0) + 0.5) / (baseline_size + 5) AS b
    FROM grid
    LEFT JOIN (SELECT kpi, quarter_start, bin, count(*) AS in_quarter FROM binned GROUP BY ALL)
        USING (kpi, quarter_start, bin)
    LEFT JOIN (SELECT kpi, bin, count(*) AS in_baseline FROM binned WHERE early GROUP BY ALL)
        USING (kpi, bin)
)
SELECT kpi, quarter_start, value_count, sum((q - b) * ln(q / b)) AS stability_index
FROM shares
GROUP BY ALL
