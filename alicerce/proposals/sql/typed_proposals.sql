-- The raw proposals in the processed order and types.
SELECT id_proposta, cep, cidade_obra, uf_obra, regiao_incc, padrao_acabamento, cenario_viabilidade,
       area_construida_m2, qtd_unidades::INT AS qtd_unidades,
       total_pavimentos::INT AS total_pavimentos, num_subsolos::INT AS num_subsolos,
       data_proposta::DATE AS data_proposta, data_inicio_obra::DATE AS data_inicio_obra,
       data_conclusao_obra::DATE AS data_conclusao_obra,
       vgv, custo_terreno, custo_construcao, outras_despesas, imposto_estimado,
       valor_financiamento_pretendido, margem_inicial
FROM proposals
