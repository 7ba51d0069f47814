WITH judged AS (
    SELECT *, list_bool_and([
        coalesce(regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') AND text NOT LIKE '%/0000'
                 AND try_strptime(text, '%d/%m/%Y') IS NOT NULL, false)
        FOR text IN [start_date, end_date]]) AS dated
    FROM series_config
)
SELECT *, if(violation_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'has_rows', (count(*) = 0)::BIGINT FROM judged
    UNION ALL
    SELECT 'has_unique_codes', count(*)
    FROM (SELECT code FROM judged GROUP BY code HAVING count(*) > 1)
    UNION ALL
    SELECT 'has_snake_case_names', count(*) FROM judged
    WHERE (name = lower(name) AND name NOT LIKE '% %' AND name NOT LIKE '%-%') IS NOT TRUE
    UNION ALL
    SELECT 'has_valid_dates', count(*) FROM judged WHERE NOT dated
    UNION ALL
    SELECT 'has_supported_frequency', count(*) FROM judged
    WHERE (frequency IN ('daily', 'monthly')) IS NOT TRUE
) AS report (name, violation_count)
