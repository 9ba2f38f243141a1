-- uses: expenses
SELECT deputado_id, tipo_despesa, data_documento::date AS data_documento, cnpj_cpf_fornecedor AS cnpj_cpf,
    count(*) AS qtd_notas, max(valor_liquido) AS maior_nota, sum(valor_liquido)::decimal(28, 2) AS total_recebido,
    max(category_limit) AS limite
FROM (
    SELECT *, avg(valor_liquido) OVER alike + 3 * nullif(stddev_samp(valor_liquido) OVER alike, 0) AS category_limit
    FROM expenses
    WINDOW alike AS (PARTITION BY tipo_despesa)
)
WHERE valor_liquido > 0 AND cnpj_cpf_fornecedor IS NOT NULL AND data_documento IS NOT NULL
GROUP BY ALL
HAVING maior_nota <= limite AND total_recebido > limite
