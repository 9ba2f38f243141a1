-- uses: expenses, silver_deputies, gold_dim_supplier
SELECT cod_documento, deputado_id, 'SPD-002' AS code, 2 AS score, valor_liquido AS valor,
    e.cnpj_cpf_fornecedor AS cnpj_cpf, s.nome_fornecedor AS fornecedor,
    round(mean, 2) AS media, round(deviation, 2) AS desvio_padrao, round(mean + 3 * deviation, 2) AS limite
FROM (SELECT *, avg(valor_liquido) OVER () AS mean, stddev_samp(valor_liquido) OVER () AS deviation FROM expenses) e
JOIN silver_deputies USING (deputado_id)
JOIN gold_dim_supplier s ON s.cnpj_cpf_fornecedor IS NOT DISTINCT FROM e.cnpj_cpf_fornecedor
WHERE deviation > 0 AND valor_liquido > mean + 3 * deviation
