-- uses: expenses, company_records
SELECT cnpj, nullif(razao_social, '') AS razao_social, capital_social,
    sum(valor_liquido)::decimal(28, 2) AS total_recebido, count(*) AS qtd_notas,
    ((total_recebido * 2000000)::hugeint // (capital_social::decimal(28, 2) * 100)::hugeint + 1) // 2 / 100
        AS percentual_do_capital
FROM expenses JOIN company_records ON cnpj = cnpj_cpf_fornecedor
WHERE capital_social > 0 AND length(cnpj) >= 14
GROUP BY cnpj, razao_social, capital_social
HAVING total_recebido > capital_social
