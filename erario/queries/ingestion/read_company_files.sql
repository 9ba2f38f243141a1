-- uses: landed_records
SELECT
    file_path, nullif(record ->> 'cnpj', '') AS cnpj, nullif(record ->> 'razao_social', '') AS razao_social,
    nullif(record ->> 'data_inicio_atividade', '') AS data_abertura,
    try_cast(regexp_extract(record ->> 'capital_social', '^[+-]?[0-9.]+$') AS decimal(18, 2)) AS capital_social,
    nullif(record ->> 'descricao_situacao_cadastral', '') AS situacao_cadastral, nullif(record ->> 'uf', '') AS uf,
    [nullif(entry ->> 'nome_socio', '') FOR entry IN json_extract(record, '$.qsa[*]')] AS socios
FROM landed_records
WHERE connector = 'empresas'
