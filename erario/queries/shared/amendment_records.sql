-- Every raw amendment record, with its amounts read from Brazilian notation.
SELECT
    nullif(codigoemenda, '') AS codigo_emenda, ano, nullif(tipoemenda, '') AS tipo_emenda,
    nullif(autor, '') AS autor, nullif(nomeautor, '') AS nome_autor, nullif(numeroemenda, '') AS numero_emenda,
    nullif(localidadedogasto, '') AS localidade_gasto, nullif(funcao, '') AS funcao, nullif(subfuncao, '') AS subfuncao,
    amounts[1] AS valor_empenhado, amounts[2] AS valor_liquidado, amounts[3] AS valor_pago,
    amounts[4] AS valor_resto_inscrito, amounts[5] AS valor_resto_cancelado, amounts[6] AS valor_resto_pago, seq
FROM (
    SELECT *, [
        try_cast(regexp_extract(replace(replace(text, '.', ''), ',', '.'), '^ *([+-]?[0-9.]+) *$', 1) AS decimal(18, 2))
        FOR text IN [valorempenhado, valorliquidado, valorpago, valorrestoinscrito, valorrestocancelado, valorrestopago]
    ] AS amounts
    FROM raw_emendas
)
