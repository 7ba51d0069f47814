SELECT code AS series_code, name AS series_name
FROM series_config ANTI JOIN observations ON code = series_code
