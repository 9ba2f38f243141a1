-- uses: company_records, company_links
WITH RECURSIVE reached (cnpj, other) AS (
    SELECT cnpj, cnpj FROM company_records
    UNION
    SELECT cnpj, dst FROM reached JOIN company_links ON src = other
)
SELECT cnpj, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY cnpj
