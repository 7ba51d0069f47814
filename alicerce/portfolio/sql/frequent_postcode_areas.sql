SELECT left(site, 5) AS cep_prefix, count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM proposal_sites
WHERE site IS NOT NULL
GROUP BY cep_prefix
QUALIFY estimated_count * 500 >= total_rows
