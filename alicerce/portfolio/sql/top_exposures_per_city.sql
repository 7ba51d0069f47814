SELECT cidade_obra, rank() OVER (PARTITION BY cidade_obra ORDER BY loan DESC) AS loan_rank,
       id_proposta, valor_financiamento_pretendido,
       loan / sum(loan) OVER (PARTITION BY cidade_obra) AS city_share
FROM proposal_figures
WHERE loan > 0
QUALIFY loan_rank <= 10
