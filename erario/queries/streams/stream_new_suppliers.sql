SELECT cnpjcpffornecedor AS cnpj, min(fetched_at) AS first_fetched_at,
    EXISTS (FROM raw_empresas r WHERE r.cnpj = cnpjcpffornecedor) AS registered
FROM raw_despesas
WHERE length(cnpjcpffornecedor) >= 14
GROUP BY cnpjcpffornecedor
