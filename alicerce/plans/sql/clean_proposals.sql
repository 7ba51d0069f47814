WITH spellings AS (
    SELECT map(list(field || label), list(likely_label)) AS likely FROM unknown_proposal_labels
), eligible AS (
    SELECT *, regexp_replace(cep, '[^0-9]', '', 'g') AS digits,
           [cep, cidade_obra, uf_obra, regiao_incc, padrao_acabamento, cenario_viabilidade]
               AS before
    FROM proposals, spellings
    WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
), mended AS (
    SELECT * EXCLUDE (likely, digits) REPLACE (
        if(length(digits) = 8, digits[:5] || '-' || digits[6:], cep) AS cep,
        coalesce(likely['cidade_obra' || cidade_obra], cidade_obra) AS cidade_obra,
        coalesce(likely['uf_obra' || uf_obra], uf_obra) AS uf_obra,
        coalesce(likely['regiao_incc' || regiao_incc], regiao_incc) AS regiao_incc,
        coalesce(likely['padrao_acabamento' || padrao_acabamento], padrao_acabamento)
            AS padrao_acabamento,
        coalesce(likely['cenario_viabilidade' || cenario_viabilidade], cenario_viabilidade)
            AS cenario_viabilidade)
    FROM eligible
), versions AS (
    SELECT * EXCLUDE (before), count(*) AS source_rows,
           bool_or(before IS DISTINCT FROM
               [cep, cidade_obra, uf_obra, regiao_incc, padrao_acabamento, cenario_viabilidade]
           ) AS repaired
    FROM mended GROUP BY ALL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY id_proposta) = 1
