-- Each configured series' window as dates.
SELECT code AS series_code,
       strptime(start_date, '%d/%m/%Y')::DATE AS start_date,
       strptime(end_date, '%d/%m/%Y')::DATE AS end_date
FROM series_config
