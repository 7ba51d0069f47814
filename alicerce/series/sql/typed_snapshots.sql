-- Every snapshot row with its date and value typed, and flags for unreadable text.
SELECT *,
       CASE WHEN regexp_full_match(data, ' *\d{1,2}/\d{1,2}/\d{4} *') AND data NOT LIKE '%/0000%'
            THEN try_strptime(trim(data), '%d/%m/%Y')::DATE END AS reference_date,
       CASE WHEN regexp_full_match(valor, ' *[+-]?\d+([.,]\d+)? *')
            THEN replace(trim(valor), ',', '.')::DOUBLE END AS value,
       data IS NOT NULL AND reference_date IS NULL AS bad_date,
       valor IS NOT NULL AND value IS NULL AS bad_value
FROM series_snapshots
