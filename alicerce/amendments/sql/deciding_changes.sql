-- Each proposal's last change.
SELECT *
FROM proposal_updates
WHERE id_proposta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_proposta ORDER BY changed_at DESC, update_id DESC) = 1
