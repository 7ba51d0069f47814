SELECT data, valor, series_code, series_name, source, frequency FROM newest_snapshot_rows
