-- uses: expense_records
-- The first record of each document, with its place among all by period and arrival.
SELECT *, row_number() OVER (ORDER BY ano_referencia NULLS LAST, mes_referencia NULLS LAST, seq) AS place
FROM (SELECT * FROM expense_records QUALIFY row_number() OVER (PARTITION BY cod_documento ORDER BY seq) = 1)
