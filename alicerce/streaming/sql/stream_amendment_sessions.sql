WITH pauses AS (
    SELECT *, changed_at - lag(changed_at) OVER (
                  PARTITION BY id_proposta ORDER BY changed_at, update_id) AS pause,
           if(change_type = 'upsert', valor_financiamento_pretendido, NULL) AS loan
    FROM distinct_changes
    WHERE id_proposta IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (
                  PARTITION BY id_proposta ORDER BY changed_at, update_id) AS session_no
    FROM pauses
)
SELECT id_proposta, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS change_count, min(loan) AS least_loan, max(loan) AS greatest_loan
FROM numbered
GROUP BY id_proposta, session_no
