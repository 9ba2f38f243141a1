-- uses: company_records, partner_entries
WITH RECURSIVE above (cnpj, holder, depth) USING KEY (cnpj, holder) AS (
    SELECT cnpj, cnpj, 1 FROM company_records
    UNION ALL
    SELECT DISTINCT a.cnpj, parent.cnpj, a.depth + 1
    FROM above a
    JOIN partner_entries p ON p.cnpj = a.holder
    JOIN company_records parent ON parent.cnpj = p.cnpj_cpf_do_socio
    ANTI JOIN recurring.above known ON known.cnpj = a.cnpj AND known.holder = parent.cnpj
)
SELECT a.cnpj, nome_socio, cnpj_cpf_do_socio, min(depth) AS depth
FROM above a JOIN partner_entries p ON p.cnpj = a.holder
WHERE starts_with(cnpj_cpf_do_socio, '***') AND nome_socio IS NOT NULL
    AND cnpj_cpf_do_socio NOT IN (SELECT cnpj FROM company_records)
GROUP BY ALL
