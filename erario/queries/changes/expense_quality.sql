-- uses: expense_records
SELECT ano_referencia AS ano, count(*) AS raw_rows, count(*) FILTER (stays) AS kept,
    count(*) FILTER (NOT stays AND coalesce(cod_documento, 0) = 0) AS dropped_without_code,
    count(*) FILTER (stays AND date_text IS NOT NULL AND data_documento IS NULL) AS bad_date,
    count(*) FILTER (stays AND valor_liquido IS NULL) AS no_amount,
    count(*) FILTER (stays AND cnpj_cpf_fornecedor IS NULL) AS no_supplier,
    count(*) FILTER (stays AND NOT regexp_full_match(cnpj_cpf_fornecedor, '[0-9]{11}|[0-9]{14}')) AS odd_supplier,
    count(*) FILTER (stays AND deputado_id NOT IN (SELECT id FROM raw_deputados)) AS unlisted_deputy
FROM (SELECT *, row_number() OVER (PARTITION BY cod_documento ORDER BY seq) = 1 AS stays FROM expense_records)
GROUP BY ano_referencia
