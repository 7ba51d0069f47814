WITH known (field, label) AS (
    SELECT 'cenario_viabilidade', unnest(['Viável', 'Apertado', 'Inviável'])
    UNION SELECT 'padrao_acabamento', padrao_acabamento FROM finish_standards
    UNION SELECT 'regiao_incc', regiao_incc FROM cities
    UNION SELECT 'uf_obra', uf FROM cities
    UNION SELECT 'cidade_obra', cidade FROM cities
), used AS (
    SELECT field, label, count(*) AS proposal_count
    FROM (
        UNPIVOT (SELECT * FROM processed_proposals)
        ON cenario_viabilidade, padrao_acabamento, regiao_incc, uf_obra, cidade_obra
        INTO NAME field VALUE label
    )
    GROUP BY ALL
)
SELECT *, (
    SELECT min(k.label) FROM known k
    WHERE k.field = used.field
      AND lower(strip_accents(regexp_replace(k.label, '[\s\pZ]', '', 'g')))
        = lower(strip_accents(regexp_replace(used.label, '[\s\pZ]', '', 'g')))
    HAVING count(*) = 1
) AS likely_label
FROM used ANTI JOIN known USING (field, label)
