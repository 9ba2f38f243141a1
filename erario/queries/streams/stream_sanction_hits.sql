-- uses: expenses, sanctions
SELECT deputado_id, cnpj_cpf AS cnpj, CASE lista WHEN 'ceis' THEN 'SUP-003' ELSE 'SUP-004' END AS code,
    count(*) AS qtd_notas, coalesce(sum(valor_liquido), 0)::decimal(28, 2) AS total_recebido,
    min(fetched_at) AS first_fetched_at
FROM expenses JOIN (SELECT DISTINCT lista, cnpj_cpf FROM sanctions) ON cnpj_cpf = cnpj_cpf_fornecedor
WHERE length(cnpj_cpf) >= 14
GROUP BY deputado_id, cnpj_cpf, lista
