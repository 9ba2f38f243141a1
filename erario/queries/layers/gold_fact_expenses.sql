-- uses: expenses, gold_dim_deputy, gold_dim_supplier, gold_dim_category
SELECT place AS despesa_key, parlamentar_key, fornecedor_key, categoria_key, cod_documento, num_documento,
    data_documento, ano_referencia, mes_referencia, valor_documento, valor_liquido, valor_glosa, tipo_documento,
    url_documento
FROM expenses e
LEFT JOIN gold_dim_deputy USING (deputado_id)
JOIN gold_dim_supplier s ON s.cnpj_cpf_fornecedor IS NOT DISTINCT FROM e.cnpj_cpf_fornecedor
JOIN gold_dim_category ON descricao_despesa IS NOT DISTINCT FROM tipo_despesa
