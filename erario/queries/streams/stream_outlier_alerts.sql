-- uses: expense_records
WITH firsts AS (
    SELECT *, fetched_at < '2025-01-01' AS is_history FROM expense_records
    QUALIFY row_number() OVER (PARTITION BY cod_documento ORDER BY is_history DESC, seq) = 1
)
SELECT cod_documento, deputado_id, fetched_at, cnpj_cpf_fornecedor AS cnpj_cpf, valor_liquido AS valor, limite
FROM (
    SELECT *,
        (SELECT avg(valor_liquido) + 3 * nullif(stddev_samp(valor_liquido), 0) FROM firsts WHERE is_history) AS limite
    FROM firsts WHERE NOT is_history
)
WHERE valor_liquido > limite
