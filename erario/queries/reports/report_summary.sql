-- uses: expenses, silver_deputies
SELECT deputado_id, nome_parlamentar, sigla_partido, sigla_uf, count(seq) AS total_despesas,
    sum(valor_liquido)::decimal(28, 2) AS total_gasto,
    ((abs(total_gasto * 200)::hugeint // count(valor_liquido) + 1) // 2 * sign(total_gasto) * 0.01)::decimal(18, 2)
        AS media_gasto,
    count(DISTINCT coalesce(cnpj_cpf_fornecedor, '')) FILTER (seq IS NOT NULL) AS total_fornecedores
FROM silver_deputies LEFT JOIN expenses USING (deputado_id)
GROUP BY deputado_id, nome_parlamentar, sigla_partido, sigla_uf
