-- uses: landed_records
SELECT
    file_path, posicao, try_cast(record ->> 'deputado_id' AS bigint) AS deputado_id,
    try_cast(record ->> 'ano' AS integer) AS ano_referencia, try_cast(record ->> 'mes' AS integer) AS mes_referencia,
    try_cast(record ->> 'codDocumento' AS bigint) AS cod_documento,
    nullif(record ->> 'tipoDespesa', '') AS tipo_despesa,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}') AND NOT contains(day, '0000')
         THEN try_strptime(day, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y']) END AS data_documento,
    nullif(record ->> 'nomeFornecedor', '') AS nome_fornecedor,
    nullif(record ->> 'cnpjCpfFornecedor', '') AS cnpj_cpf_fornecedor,
    amounts[1] AS valor_documento, amounts[2] AS valor_liquido, amounts[3] AS valor_glosa
FROM (
    SELECT *, trim(record ->> 'dataDocumento', ' ') AS day, [
        try_cast(regexp_extract(record ->> key, '^[+-]?[0-9.]+$') AS decimal(18, 2))
        FOR key IN ['valorDocumento', 'valorLiquido', 'valorGlosa']
    ] AS amounts
    FROM landed_records WHERE connector = 'despesas'
)
