SELECT id_proposta, data_proposta, reference_date AS rate_date, value AS daily_percent,
       100 * ((1 + value / 100) ^ 252 - 1) AS annual_percent
FROM processed_proposals
ASOF LEFT JOIN (SELECT * FROM series_days WHERE series_code = 11) ON data_proposta >= reference_date
