-- uses: contract_records
SELECT codigo_orgao, numero, data_assinatura, cnpj_cpf AS cnpj_contratado, valor
FROM contract_records
WHERE codigo_orgao IN (SELECT termo FROM watchlist WHERE tipo = 'orgao' AND termo <> '')
    AND data_assinatura BETWEEN '2024-01-01' AND '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY codigo_orgao, numero ORDER BY seq) = 1
