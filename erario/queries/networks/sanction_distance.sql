-- uses: company_records, company_links, sanctions
WITH RECURSIVE reached (cnpj, hops, nearest_cnpj) USING KEY (cnpj) AS (
    SELECT cnpj, 0, cnpj FROM company_records WHERE cnpj IN (SELECT cnpj_cpf FROM sanctions)
    UNION ALL
    SELECT dst, min(r.hops) + 1, min(r.nearest_cnpj)
    FROM reached r
    JOIN company_links ON src = r.cnpj
    ANTI JOIN recurring.reached known ON known.cnpj = dst
    GROUP BY dst
)
SELECT * FROM reached
