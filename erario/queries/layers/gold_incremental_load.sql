-- uses: expense_records
SELECT row_number() OVER (ORDER BY min(place)) AS fornecedor_key, cnpj_cpf_fornecedor,
    arg_min_null(nome_fornecedor, place) AS nome_fornecedor, min(load_no) AS first_load, count(*) AS qtd_notas,
    sum(valor_liquido)::decimal(28, 2) AS total
FROM (
    SELECT *, row_number() OVER (ORDER BY load_no, ano_referencia NULLS LAST, mes_referencia NULLS LAST, seq) AS place
    FROM (
        SELECT *, CASE WHEN fetched_at < '2025-01-01' THEN 1 ELSE 2 END AS load_no
        FROM expense_records
        QUALIFY row_number() OVER (PARTITION BY cod_documento ORDER BY load_no, seq) = 1
    )
)
GROUP BY cnpj_cpf_fornecedor
