WITH shares AS (
    SELECT regiao_incc, cidade_obra,
           sum(vgv) / sum(sum(vgv)) OVER () AS of_all,
           sum(vgv) / sum(sum(vgv)) OVER (PARTITION BY regiao_incc) AS of_region,
           row_number() OVER (PARTITION BY regiao_incc ORDER BY sum(vgv) DESC, cidade_obra) AS place
    FROM processed_proposals
    GROUP BY regiao_incc, cidade_obra
)
SELECT regiao_incc, sum(of_all) AS vgv_share, sum(of_region ^ 2) AS city_hhi,
       first(cidade_obra ORDER BY place) AS top_city, max(of_region) AS top_city_share,
       sum(of_region) FILTER (place <= 5) AS top_five_share
FROM shares
GROUP BY regiao_incc
