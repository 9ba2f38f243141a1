-- uses: dominant_suppliers, silver_deputies, gold_dim_supplier
SELECT deputado_id, cnpj_cpf, 'SPD-001' AS code, 2 AS score, nome_parlamentar AS deputado, sigla_partido AS partido,
    nome_fornecedor AS fornecedor, valor_fornecedor, valor_total, percentual
FROM dominant_suppliers
JOIN silver_deputies USING (deputado_id)
JOIN gold_dim_supplier ON cnpj_cpf_fornecedor IS NOT DISTINCT FROM cnpj_cpf
