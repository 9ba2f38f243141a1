-- uses: expenses
SELECT row_number() OVER (ORDER BY min(place)) AS fornecedor_key, cnpj_cpf_fornecedor,
    arg_min_null(nome_fornecedor, place) AS nome_fornecedor
FROM expenses
GROUP BY cnpj_cpf_fornecedor
