WITH eligible AS (
    SELECT *, count(*) OVER (PARTITION BY id_proposta) AS copies
    FROM typed_proposals
    WHERE id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0
), counts AS (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) - (SELECT count(*) FROM eligible WHERE COLUMNS(*) IS NOT NULL) AS has_no_nulls,
           count(DISTINCT id_proposta) FILTER (copies > 1) AS has_no_duplicate_ids,
           count(*) FILTER (cenario_viabilidade NOT IN ('Viável', 'Apertado', 'Inviável'))
               AS known_scenario,
           count(*) FILTER (padrao_acabamento NOT IN ('Alto', 'Médio', 'Econômico'))
               AS known_standard,
           count(cidade_obra) FILTER (cidade_obra NOT IN (SELECT cidade FROM cities)) AS known_city,
           count(*) FILTER (data_inicio_obra < data_proposta
                            OR data_conclusao_obra < data_inicio_obra) AS dates_in_order,
           count(*) FILTER (round(abs(custo_terreno + custo_construcao + outras_despesas
                                      + imposto_estimado + margem_inicial - vgv), 2) > 0.1)
               AS identity_holds
    FROM eligible
)
SELECT *, if(violation_count = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE violation_count)
