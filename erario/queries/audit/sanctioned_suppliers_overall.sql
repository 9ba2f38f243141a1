-- uses: expenses, sanctions
SELECT cnpj, if(lista = 'ceis', 'SUP-003', 'SUP-004') AS code, qtd_notas, fornecedor, total_recebido, tipo_sancao,
    data_inicio, data_fim, orgao_sancionador
FROM (
    SELECT cnpj_cpf_fornecedor AS cnpj, count(*) AS qtd_notas, arg_min_null(nome_fornecedor, place) AS fornecedor,
        coalesce(sum(valor_liquido), 0)::decimal(28, 2) AS total_recebido
    FROM expenses WHERE length(cnpj_cpf_fornecedor) >= 14 GROUP BY ALL
)
JOIN sanctions ON cnpj_cpf = cnpj
QUALIFY row_number() OVER (PARTITION BY lista, cnpj ORDER BY seq) = 1
