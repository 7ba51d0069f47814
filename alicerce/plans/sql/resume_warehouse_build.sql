SELECT table_name, row_count FROM export_serving_tables
UNION ALL
SELECT 'raw_bacen_series', count(*) FROM newest_snapshot_rows
UNION ALL
SELECT 'processed_bacen_series', count(*) FROM observations
UNION ALL
SELECT 'analytics_macro_indicators', count(*) FROM build_macro_indicators
