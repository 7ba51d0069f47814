WITH instants AS (
    SELECT *, (change_type, cenario_viabilidade, vgv, custo_construcao,
               valor_financiamento_pretendido) AS terms
    FROM proposal_updates
    WHERE id_proposta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_proposta, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM instants
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id_proposta ORDER BY changed_at)
)
SELECT id_proposta, count(*) FILTER (change_type = 'upsert') OVER in_order AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       cenario_viabilidade, vgv, custo_construcao, valor_financiamento_pretendido
FROM turns
WINDOW in_order AS (PARTITION BY id_proposta ORDER BY changed_at)
QUALIFY change_type = 'upsert'
