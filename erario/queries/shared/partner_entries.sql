-- uses: company_records
-- The distinct partners on each company's first record.
SELECT DISTINCT cnpj, nullif(entry.nome_socio, '') AS nome_socio,
    nullif(entry.cnpj_cpf_do_socio, '') AS cnpj_cpf_do_socio
FROM (SELECT cnpj, unnest(qsa) AS entry FROM company_records)
