-- uses: expenses, partner_entries
SELECT deputado_id, nome_socio, cnpj_cpf_do_socio, count(DISTINCT cnpj) AS empresas,
    list_sort(list(DISTINCT cnpj)) AS cnpjs, sum(valor_liquido)::decimal(28, 2) AS total
FROM expenses JOIN partner_entries ON cnpj = cnpj_cpf_fornecedor
WHERE nome_socio IS NOT NULL AND cnpj_cpf_do_socio IS NOT NULL
GROUP BY deputado_id, nome_socio, cnpj_cpf_do_socio
HAVING count(DISTINCT cnpj) > 1
