-- The records of the configured series' good responses, as text and typed.
WITH good AS (
    SELECT *, extraction_timestamp = max(extraction_timestamp) OVER (PARTITION BY code) AS is_newest
    FROM judged_responses JOIN series_config ON code = series_code
    WHERE outcome = 'good'
), records AS (
    SELECT *, unnest(json_extract(body, '$[*]')) AS element FROM good
)
SELECT series_code, name AS series_name, 'BACEN_SGS' AS source, frequency,
       extraction_timestamp, is_newest,
       element ->> 'data' AS data,
       element ->> 'valor' AS valor,
       CASE WHEN regexp_full_match(data, ' *\d{1,2}/\d{1,2}/\d{4} *') AND data NOT LIKE '%/0000%'
            THEN try_strptime(trim(data), '%d/%m/%Y')::DATE END AS reference_date,
       CASE WHEN regexp_full_match(valor, ' *[+-]?\d+([.,]\d+)? *')
            THEN replace(trim(valor), ',', '.')::DOUBLE END AS value,
       (data IS NULL) = (reference_date IS NULL) AND (valor IS NULL) = (value IS NULL) AS readable
FROM records
