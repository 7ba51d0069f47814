SELECT * FROM proposals ANTI JOIN deciding_changes USING (id_proposta)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, batch_id, change_type, changed_at, received_at)
FROM deciding_changes
WHERE change_type = 'upsert'
