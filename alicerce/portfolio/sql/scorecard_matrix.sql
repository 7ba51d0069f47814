SELECT padrao_acabamento,
       count(*) FILTER (place = 1) AS qtd_viaveis,
       count(*) FILTER (place = 2) AS qtd_apertados,
       count(*) FILTER (place = 3) AS qtd_inviaveis,
       count(*) FILTER (place IS NULL) AS qtd_outros,
       avg(100 * margem_pct_vgv) FILTER (place = 1) AS margem_viaveis,
       avg(100 * margem_pct_vgv) FILTER (place = 2) AS margem_apertados,
       avg(100 * margem_pct_vgv) FILTER (place = 3) AS margem_inviaveis,
       avg(100 * margem_pct_vgv) FILTER (place IS NULL) AS margem_outros
FROM (
    SELECT *, list_position(['Viável', 'Apertado', 'Inviável'], cenario_viabilidade) AS place
    FROM processed_proposals
)
GROUP BY padrao_acabamento
