-- uses: expenses, agency_contracts
SELECT *
FROM (
    SELECT cnpj_cpf_fornecedor AS cnpj, count(*) AS qtd_notas, count(DISTINCT deputado_id) AS deputados,
        sum(valor_liquido)::decimal(28, 2) AS total_despesas
    FROM expenses WHERE length(cnpj_cpf_fornecedor) >= 14 GROUP BY ALL
)
JOIN (
    SELECT cnpj_cpf AS cnpj, count(*) AS contratos, count(DISTINCT codigo_orgao) AS orgaos,
        sum(valor)::decimal(28, 2) AS total_contratos
    FROM agency_contracts GROUP BY ALL
) USING (cnpj)
