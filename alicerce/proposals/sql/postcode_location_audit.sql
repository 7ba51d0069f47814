WITH owners AS (
    SELECT site, cidade, uf, cities.regiao_incc AS regiao
    FROM (SELECT DISTINCT site FROM proposal_sites)
    JOIN cities ON left(site, 5)::INT BETWEEN cep_start AND cep_end
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY cep_end - cep_start, cidade) = 1
)
SELECT id_proposta, cep,
       CASE WHEN site IS NULL THEN 'malformed'
            WHEN cidade IS NULL THEN 'unassigned'
            WHEN (cidade_obra = cidade AND uf_obra = uf AND regiao_incc = regiao) IS NOT TRUE
            THEN 'mismatch' END AS finding,
       cidade AS registry_city, uf AS registry_state, regiao AS registry_region
FROM proposal_sites LEFT JOIN owners USING (site)
WHERE finding IS NOT NULL
