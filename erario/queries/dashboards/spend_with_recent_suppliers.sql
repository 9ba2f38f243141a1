-- uses: expenses, silver_deputies, company_records
SELECT deputado_id, count(cnpj) AS qtd_notas, count(DISTINCT cnpj) AS fornecedores,
    (sum(valor_liquido) FILTER (cnpj IS NOT NULL))::decimal(28, 2) AS total_recente,
    sum(valor_liquido)::decimal(28, 2) AS total_gasto
FROM expenses
JOIN silver_deputies USING (deputado_id)
LEFT JOIN company_records ON cnpj = cnpj_cpf_fornecedor AND date_diff('month', opened, data_documento::date) < 12
GROUP BY deputado_id
HAVING count(cnpj) > 0
