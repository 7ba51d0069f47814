WITH binned AS (
    SELECT *, CASE WHEN value IS NULL THEN 0
                   ELSE 1 + 10 * (rank() OVER (PARTITION BY kpi ORDER BY value NULLS LAST) - 1)
                            // count(value) OVER (PARTITION BY kpi) END::INT AS bin
    FROM kpi_values
    WHERE defaulted IS NOT NULL
)
SELECT kpi, bin, min(value) AS least_value, max(value) AS greatest_value,
       count(*) FILTER (defaulted = 0) AS good_count, count(*) FILTER (defaulted = 1) AS bad_count,
       ln((good_count + 0.5) / (sum(good_count) OVER (PARTITION BY kpi) + 0.5))
           - ln((bad_count + 0.5) / (sum(bad_count) OVER (PARTITION BY kpi) + 0.5))
           AS weight_of_evidence
FROM binned
GROUP BY kpi, bin
