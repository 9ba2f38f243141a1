-- uses: landed_records
SELECT
    file_path, posicao, nullif(record ->> 'codigoEmenda', '') AS codigo_emenda,
    try_cast(record ->> 'ano' AS integer) AS ano, nullif(record ->> 'nomeAutor', '') AS nome_autor,
    nullif(record ->> 'localidadeDoGasto', '') AS localidade_gasto, nullif(record ->> 'funcao', '') AS funcao,
    amounts[1] AS valor_empenhado, amounts[2] AS valor_pago
FROM (
    SELECT *, [
        try_cast(regexp_extract(replace(replace(text, '.', ''), ',', '.'), '^ *([+-]?[0-9.]+) *$', 1) AS decimal(18, 2))
        FOR text IN [record ->> 'valorEmpenhado', record ->> 'valorPago']
    ] AS amounts
    FROM landed_records WHERE connector = 'emendas'
)
