-- uses: expenses, sanctions
SELECT cod_documento, deputado_id, cnpj_cpf AS cnpj, e.data_documento::date AS data_documento, valor_liquido,
    count(*) FILTER (lista = 'ceis') AS ceis_entries, count(*) FILTER (lista = 'cnep') AS cnep_entries,
    min(first_day) AS sanctioned_since
FROM expenses e
JOIN sanctions ON cnpj_cpf = cnpj_cpf_fornecedor AND e.data_documento::date BETWEEN first_day AND last_day
WHERE length(cnpj_cpf) >= 14
GROUP BY ALL
