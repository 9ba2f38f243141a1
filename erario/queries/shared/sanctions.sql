-- The entries of both sanction lists, flat, with the bare id and the period in force.
SELECT
    lista, seq, nullif(regexp_replace(sancionado.codigoformatado, '[./-]', '', 'g'), '') AS cnpj_cpf,
    sancionado.codigoformatado AS codigo, sancionado.nome AS nome,
    coalesce(tiposancao.descricaoresumida, '') AS tipo_sancao, coalesce(datainiciosancao, '') AS data_inicio,
    coalesce(datafimsancao, '') AS data_fim, coalesce(orgaosancionador.nome, '') AS orgao_sancionador,
    try_strptime(regexp_extract(datainiciosancao, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::date AS first_day,
    coalesce(try_strptime(regexp_extract(datafimsancao, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::date, 'infinity') AS last_day
FROM (SELECT 'ceis' AS lista, * FROM raw_ceis UNION ALL SELECT 'cnep', * FROM raw_cnep)
