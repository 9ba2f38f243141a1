-- uses: expenses
SELECT cnpj_cpf_fornecedor AS cnpj, regexp_full_match(cnpj_cpf_fornecedor, '[0-9]{14}') AS well_formed,
    count(*) AS qtd_notas, count(DISTINCT deputado_id) AS deputados,
    sum(valor_liquido)::decimal(28, 2) AS total_recebido
FROM expenses
WHERE length(cnpj_cpf_fornecedor) >= 14 AND NOT EXISTS (FROM raw_empresas r WHERE r.cnpj = cnpj_cpf_fornecedor)
GROUP BY cnpj_cpf_fornecedor
