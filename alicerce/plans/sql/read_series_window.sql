SELECT series_code, series_name, data, valor
FROM response_records
WHERE is_newest AND reference_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
