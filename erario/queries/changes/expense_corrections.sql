-- uses: expense_records
SELECT DISTINCT v.cod_documento, a.deputado_id, versions, a.valor_liquido AS first_liquido,
    z.valor_liquido AS last_liquido,
    a.valor_glosa AS first_glosa, z.valor_glosa AS last_glosa,
    (z.valor_liquido::decimal(28, 2) - a.valor_liquido)::decimal(28, 2) AS difference,
    a.cnpj_cpf_fornecedor IS DISTINCT FROM z.cnpj_cpf_fornecedor AS supplier_changed
FROM (
    SELECT cod_documento, count(DISTINCT seq) AS versions, min(seq) AS first_seq, max(seq) AS last_seq
    FROM expense_records WHERE cod_documento <> 0 GROUP BY cod_documento
) v
JOIN expense_records a ON a.seq = first_seq
JOIN expense_records z ON z.seq = last_seq
WHERE supplier_changed OR first_liquido IS DISTINCT FROM last_liquido OR first_glosa IS DISTINCT FROM last_glosa
