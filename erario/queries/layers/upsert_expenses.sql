-- uses: expense_records
SELECT cod_documento,
    CASE WHEN fetched_at < '2025-01-01' THEN 'kept'
         WHEN min(fetched_at) OVER (PARTITION BY cod_documento) < '2025-01-01' THEN 'updated'
         ELSE 'inserted' END AS merge_action,
    seq, deputado_id, nome_fornecedor, cnpj_cpf_fornecedor, valor_liquido, valor_glosa
FROM expense_records
QUALIFY row_number() OVER (PARTITION BY cod_documento ORDER BY seq DESC) = 1
