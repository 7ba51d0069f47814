SELECT batch_id, count(*) FILTER (eligible) AS eligible_rows,
       count(*) FILTER (eligible AND gap > 0.1) AS violation_count,
       count(*) FILTER (eligible AND gap IS NULL) AS uncheckable_rows,
       max(gap) FILTER (eligible) AS largest_gap,
       if(violation_count > 0, 'FAIL', 'PASS') AS status
FROM distinct_changes
GROUP BY batch_id
