-- uses: expenses
SELECT cod_documento, seq, deputado_id, ano_referencia, mes_referencia, tipo_despesa, data_documento, nome_fornecedor,
    cnpj_cpf_fornecedor, valor_liquido, valor_glosa
FROM expenses
