-- Bronze files with their JSON document and, if it has the shape of its source, its records.
SELECT file_path, connector, document,
    CASE WHEN connector IN ('despesas', 'deputados') AND json_type(document, '$.dados') = 'ARRAY'
              THEN json_extract(document, '$.dados[*]')
         WHEN connector = 'emendas' AND json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
         WHEN connector = 'empresas' AND json_exists(document, '$.cnpj') THEN [document]
    END AS records
FROM (SELECT *, try_cast(content AS json) AS document FROM bronze_files)
