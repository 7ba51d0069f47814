WITH cases AS (
    SELECT *, unnest([0, 5, 10]) AS sales_drop_pct
    FROM (SELECT *, unnest([0, 10, 20, 30]) AS overrun_pct FROM proposal_figures)
), stressed AS (
    SELECT *, margem_inicial - custo_construcao * overrun_pct / 100 - vgv * sales_drop_pct / 100
                  AS margin
    FROM cases
    WHERE margem_inicial IS NOT NULL
)
SELECT regiao_incc, overrun_pct, sales_drop_pct,
       count(*) AS proposal_count, count(*) FILTER (margin < 0) AS loss_count,
       coalesce(sum(loan) FILTER (margin < 0), 0) AS loan_at_risk,
       coalesce(sum(-margin) FILTER (margin < 0), 0) AS total_shortfall
FROM stressed
GROUP BY ALL
