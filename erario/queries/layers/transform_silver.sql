-- uses: landed_records
SELECT table_name, CASE WHEN count(key) = 0 THEN 'skipped' ELSE 'written' END AS outcome,
    count(key) AS records_read, count(DISTINCT key) AS rows_written
FROM (SELECT unnest(['ceap_despesas', 'deputados', 'emendas', 'cnpj_empresas', 'cnpj_socios']) AS table_name)
LEFT JOIN (
    SELECT table_name, [coalesce(record ->> key_field, '')] AS key
    FROM landed_records
    JOIN (VALUES ('despesas', 'ceap_despesas', 'codDocumento'), ('deputados', 'deputados', 'id'),
                 ('emendas', 'emendas', 'codigoEmenda'), ('empresas', 'cnpj_empresas', 'cnpj')
    ) AS targets (connector, table_name, key_field) USING (connector)
    UNION ALL
    SELECT 'cnpj_socios', [coalesce(text, '') FOR text IN [
        record ->> 'cnpj', entry ->> 'nome_socio', entry ->> 'qualificacao_socio', entry ->> 'data_entrada_sociedade'
    ]]
    FROM (
        SELECT record, unnest(json_extract(record, '$.qsa[*]')) AS entry
        FROM landed_records WHERE connector = 'empresas'
    )
) USING (table_name)
GROUP BY table_name
