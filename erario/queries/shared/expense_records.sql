-- Every raw expense record under its silver names, with blanks as null and the date parsed.
SELECT
    coddocumento AS cod_documento, deputado_id, ano AS ano_referencia, mes AS mes_referencia,
    nullif(tipodespesa, '') AS tipo_despesa, nullif(tipodocumento, '') AS tipo_documento,
    codtipodocumento AS cod_tipo_documento,
    CASE WHEN regexp_full_match(trim(datadocumento, ' '), '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
              AND NOT contains(datadocumento, '0000')
         THEN try_strptime(trim(datadocumento, ' '), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y'])
    END AS data_documento,
    nullif(numdocumento, '') AS num_documento, valordocumento AS valor_documento,
    nullif(urldocumento, '') AS url_documento, nullif(nomefornecedor, '') AS nome_fornecedor,
    nullif(cnpjcpffornecedor, '') AS cnpj_cpf_fornecedor, valorliquido AS valor_liquido,
    valorglosa AS valor_glosa, nullif(numressarcimento, '') AS num_ressarcimento, codlote AS cod_lote,
    parcela, seq, fetched_at, nullif(datadocumento, '') AS date_text
FROM raw_despesas
