WITH moves AS (
    SELECT p.cenario_viabilidade AS from_scenario,
           CASE change_type WHEN 'upsert' THEN 'amended' WHEN 'delete' THEN 'withdrawn'
                ELSE 'untouched' END AS outcome,
           CASE outcome WHEN 'amended' THEN c.cenario_viabilidade
                WHEN 'untouched' THEN from_scenario END AS to_scenario,
           p.valor_financiamento_pretendido AS old_loan,
           CASE outcome WHEN 'amended' THEN c.valor_financiamento_pretendido
                WHEN 'untouched' THEN old_loan END AS new_loan
    FROM processed_proposals p LEFT JOIN deciding_changes c USING (id_proposta)
)
SELECT from_scenario, outcome, to_scenario, count(*) AS proposal_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_scenario) AS from_share,
       sum(coalesce(old_loan, 0)) AS loan_before, sum(coalesce(new_loan, 0)) AS loan_after
FROM moves
GROUP BY from_scenario, outcome, to_scenario
