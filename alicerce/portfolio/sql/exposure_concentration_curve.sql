SELECT id_proposta, valor_financiamento_pretendido,
       rank() OVER largest_first AS loan_rank, cume_dist() OVER largest_first AS row_share,
       sum(loan) OVER largest_first / sum(loan) OVER () AS exposure_share
FROM proposal_figures
WHERE loan > 0
WINDOW largest_first AS (ORDER BY loan DESC)
