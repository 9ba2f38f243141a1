-- uses: contract_records
-- The first version of each agency's contract number.
SELECT * FROM contract_records QUALIFY row_number() OVER (PARTITION BY codigo_orgao, numero ORDER BY seq) = 1
