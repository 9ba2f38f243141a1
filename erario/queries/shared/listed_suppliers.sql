-- uses: expenses, sanctions
-- Each deputy's company suppliers with their first entry on each sanction list.
SELECT *
FROM (
    SELECT deputado_id, cnpj_cpf_fornecedor AS cnpj, arg_min_null(nome_fornecedor, place) AS fornecedor,
        coalesce(sum(valor_liquido), 0)::decimal(28, 2) AS total_recebido
    FROM expenses WHERE length(cnpj_cpf_fornecedor) >= 14 GROUP BY ALL
)
JOIN (SELECT * FROM sanctions QUALIFY row_number() OVER (PARTITION BY lista, cnpj_cpf ORDER BY seq) = 1)
    ON cnpj_cpf = cnpj
