-- uses: expenses
SELECT cnpj_cpf_fornecedor AS cnpj_cpf, nome_fornecedor AS fornecedor,
    coalesce(length(cnpj_cpf_fornecedor) >= 14, false) AS is_company, min(data_documento) AS primeira_despesa,
    sum(valor_liquido)::decimal(28, 2) AS total_recebido, count(*) AS qtd_notas,
    count(DISTINCT deputado_id) AS deputados
FROM expenses
GROUP BY cnpj_cpf_fornecedor, nome_fornecedor
