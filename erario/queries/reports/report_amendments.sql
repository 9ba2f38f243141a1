-- uses: amendments, silver_deputies
SELECT deputado_id, codigo_emenda,
    row_number() OVER (PARTITION BY deputado_id ORDER BY valor_pago DESC, seq) AS posicao,
    localidade_gasto, funcao, valor_pago,
    (sum(valor_pago) OVER (PARTITION BY deputado_id))::decimal(28, 2) AS total_pago
FROM (SELECT *, lower(nome_autor) AS author FROM amendments WHERE valor_pago > 0)
JOIN (SELECT deputado_id, lower(nome_parlamentar) AS name FROM silver_deputies) ON contains(author, name)
