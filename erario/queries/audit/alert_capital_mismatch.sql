-- uses: expenses, company_records
SELECT deputado_id, cnpj, nome_fornecedor AS fornecedor, 'SUP-002' AS code, 2 AS score, capital_social,
    sum(valor_liquido)::decimal(28, 2) AS total_recebido, count(*) AS qtd_notas,
    ((total_recebido * 2000000)::hugeint // (capital_social::decimal(28, 2) * 100)::hugeint + 1) // 2 / 100
        AS percentual_do_capital
FROM expenses JOIN company_records ON cnpj = cnpj_cpf_fornecedor
WHERE capital_social > 0
GROUP BY deputado_id, cnpj, nome_fornecedor, capital_social
HAVING total_recebido > capital_social
