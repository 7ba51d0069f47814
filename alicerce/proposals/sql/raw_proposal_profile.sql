SELECT cenario_viabilidade, count(*) AS row_count,
       count(vgv) AS vgv_count,
       round_even(avg(vgv) * 100, 0) / 100 AS vgv_mean,
       round_even(min(vgv) * 100, 0) / 100 AS vgv_min,
       round_even(max(vgv) * 100, 0) / 100 AS vgv_max,
       count(margem_inicial) AS margem_inicial_count,
       round_even(avg(margem_inicial) * 100, 0) / 100 AS margem_inicial_mean,
       round_even(min(margem_inicial) * 100, 0) / 100 AS margem_inicial_min,
       round_even(max(margem_inicial) * 100, 0) / 100 AS margem_inicial_max
FROM proposals
WHERE cenario_viabilidade IS NOT NULL
GROUP BY ALL
