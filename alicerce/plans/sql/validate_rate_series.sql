WITH series_checks (suffix, violation_count) AS (
    SELECT 'has_rows', (count(*) = 0)::BIGINT FROM observations
    UNION ALL
    SELECT 'has_no_nulls', count(*) FROM observations WHERE reference_date IS NULL OR value IS NULL
    UNION ALL
    SELECT 'has_no_duplicates', count(*) FROM duplicate_series_keys
    UNION ALL
    SELECT 'has_all_configured_series', count(*) FROM series_coverage WHERE is_missing
    UNION ALL
    SELECT 'dates_within_expected_range', count(*) FROM out_of_window_observations
), macro_checks (suffix, violation_count) AS (
    SELECT 'has_rows', (count(*) = 0)::BIGINT FROM build_macro_indicators
    UNION ALL
    SELECT 'has_no_nulls', count(*) - count(real_interest_proxy_percent) FROM build_macro_indicators
    UNION ALL
    SELECT 'has_no_duplicate_months', count(*)
    FROM (SELECT 1 FROM build_macro_indicators GROUP BY reference_month HAVING count(*) > 1)
)
SELECT prefix || suffix AS name, violation_count, if(violation_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'processed_bacen_series_' AS prefix, * FROM series_checks
    UNION ALL
    SELECT 'analytics_macro_indicators_', * FROM macro_checks
)
