WITH restated AS (
    SELECT regiao_incc, mes_proposta, nominal_vgv, nominal_vgv * (
               SELECT coalesce(product(1 + rate / 100), 1)
               FROM series_months WHERE series_code = 433 AND reference_month > mes_proposta
           ) AS real_vgv
    FROM (
        SELECT regiao_incc, mes_proposta, sum(vgv) AS nominal_vgv
        FROM proposal_figures WHERE mes_proposta IS NOT NULL GROUP BY ALL
    )
)
SELECT this.*, this.real_vgv / nullif(prior.real_vgv, 0) AS real_ratio_to_last_year
FROM restated this
LEFT JOIN restated prior ON prior.regiao_incc IS NOT DISTINCT FROM this.regiao_incc
    AND datediff('month', prior.mes_proposta, this.mes_proposta) = 12
