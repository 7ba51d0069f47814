-- The processed proposals with the digits of their postcode, where there are exactly eight.
SELECT *, nullif(regexp_extract(regexp_replace(cep, '\D', '', 'g'), '^\d{8}$'), '') AS site
FROM processed_proposals
