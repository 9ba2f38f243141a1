-- Every fetched version of the agencies' contracts, typed.
SELECT
    seq, codigoorgao AS codigo_orgao, coalesce(numero, '') AS numero,
    CASE WHEN regexp_full_match(dataassinatura, '\d{4}-\d\d-\d\d') AND dataassinatura >= '0001'
         THEN try_cast(dataassinatura AS date) END AS data_assinatura,
    nullif(regexp_replace(cnpjcontratado, '[./-]', '', 'g'), '') AS cnpj_cpf,
    fornecedor.nome AS fornecedor, objeto, valorinicialcompra AS valor
FROM raw_contratos
