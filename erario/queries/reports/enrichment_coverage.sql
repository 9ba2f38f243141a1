-- uses: expenses, company_records
SELECT deputado_id, count(DISTINCT cnpj_cpf_fornecedor) AS empresas, count(DISTINCT cnpj) AS registered,
    sum(valor_liquido)::decimal(28, 2) AS total,
    sum(CASE WHEN cnpj IS NULL THEN 0 ELSE valor_liquido END)::decimal(28, 2) AS total_registered,
    total_registered::double / nullif(total, 0)::double AS registered_share
FROM expenses LEFT JOIN company_records ON cnpj = cnpj_cpf_fornecedor
WHERE length(cnpj_cpf_fornecedor) >= 14
GROUP BY deputado_id
