-- uses: expenses, company_records
SELECT deputado_id, cnpj, nome_fornecedor AS fornecedor, 'SUP-001' AS code, 2 AS score, opened AS data_abertura,
    min(data_documento) AS primeira_despesa,
    date_diff('month', opened, primeira_despesa::date)::integer AS meses_diferenca,
    sum(valor_liquido)::decimal(28, 2) AS total_recebido, count(*) AS qtd_notas
FROM expenses JOIN company_records ON cnpj = cnpj_cpf_fornecedor
GROUP BY deputado_id, cnpj, nome_fornecedor, opened
HAVING meses_diferenca < 12
