-- uses: expenses
SELECT cnpj_cpf_fornecedor AS cnpj_cpf, num_documento, valor_documento, count(*) AS claims,
    count(DISTINCT deputado_id) AS deputados, min(cod_documento) FILTER (claim = 1) AS first_cod_documento,
    (sum(valor_liquido) FILTER (claim > 1))::decimal(28, 2) AS repeated_liquido
FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_cpf_fornecedor, num_documento, valor_documento ORDER BY seq) AS claim
    FROM expenses
    WHERE cnpj_cpf_fornecedor IS NOT NULL AND regexp_matches(num_documento, '[0-9]') AND valor_documento > 0
)
GROUP BY cnpj_cpf_fornecedor, num_documento, valor_documento
HAVING count(*) > 1
