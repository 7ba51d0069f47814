SELECT * FROM processed_proposals
