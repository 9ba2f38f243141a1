-- uses: expenses, silver_deputies, gold_dim_supplier
SELECT deputado_id,
    row_number() OVER (PARTITION BY deputado_id ORDER BY total DESC NULLS LAST, cnpj_cpf NULLS LAST)::integer
        AS posicao,
    cnpj_cpf, nome_fornecedor AS fornecedor, qtd, total
FROM (
    SELECT deputado_id, cnpj_cpf_fornecedor AS cnpj_cpf, count(*) AS qtd, sum(valor_liquido)::decimal(28, 2) AS total
    FROM expenses JOIN silver_deputies USING (deputado_id) GROUP BY ALL
)
JOIN gold_dim_supplier ON cnpj_cpf_fornecedor IS NOT DISTINCT FROM cnpj_cpf
QUALIFY posicao <= 10
