SELECT data, valor, series_code, series_name, source, extraction_timestamp FROM response_records
