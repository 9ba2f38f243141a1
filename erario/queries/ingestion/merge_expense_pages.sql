-- uses: page_attempts, ingest_expenses
SELECT
    request_id, row_number() OVER (PARTITION BY request_id ORDER BY pagina, place) AS posicao, pagina, deputado_id,
    try_cast(record ->> 'codDocumento' AS bigint) AS cod_documento, record ->> 'tipoDespesa' AS tipo_despesa,
    record ->> 'cnpjCpfFornecedor' AS cnpj_cpf_fornecedor
FROM (
    SELECT request_id, pagina, p.deputado_id, generate_subscripts(p.records, 1) AS place, unnest(p.records) AS record
    FROM page_attempts p JOIN ingest_expenses USING (request_id)
    WHERE connector = 'despesas' AND attempt = 1 AND landed AND pagina BETWEEN 1 AND pages
)
