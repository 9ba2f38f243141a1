-- uses: amendment_records
-- The first record of each amendment.
SELECT * FROM amendment_records QUALIFY row_number() OVER (PARTITION BY codigo_emenda ORDER BY seq) = 1
