-- uses: expenses, silver_deputies, gold_dim_supplier
SELECT ano, tipo_despesa, count(*) OVER market AS fornecedores,
    (sum(total_fornecedor) OVER market)::decimal(28, 2) AS total, cnpj_cpf_fornecedor AS cnpj_cpf,
    nome_fornecedor AS fornecedor, total_fornecedor, total_fornecedor::double / nullif(total, 0)::double AS share,
    deputados, partidos
FROM (
    SELECT ano_referencia AS ano, tipo_despesa, cnpj_cpf_fornecedor,
        coalesce(sum(valor_liquido), 0)::decimal(28, 2) AS total_fornecedor,
        count(DISTINCT deputado_id) AS deputados, count(DISTINCT sigla_partido) AS partidos
    FROM expenses JOIN silver_deputies USING (deputado_id)
    GROUP BY ALL
)
JOIN gold_dim_supplier USING (cnpj_cpf_fornecedor)
WINDOW market AS (PARTITION BY ano, tipo_despesa)
QUALIFY row_number() OVER (market ORDER BY total_fornecedor DESC, cnpj_cpf_fornecedor) = 1
