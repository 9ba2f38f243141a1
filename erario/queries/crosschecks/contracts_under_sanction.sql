-- uses: agency_contracts, sanctions
SELECT codigo_orgao, numero, cnpj_cpf, data_assinatura, valor, count(*) AS entries, min(first_day) AS sanctioned_since
FROM agency_contracts JOIN sanctions USING (cnpj_cpf)
WHERE data_assinatura BETWEEN first_day AND last_day
GROUP BY ALL
