-- uses: expenses, silver_deputies, silver_companies, silver_partners
SELECT deputado_id,
    row_number() OVER (
        PARTITION BY deputado_id
        ORDER BY razao_social NULLS LAST, nome_socio NULLS LAST, cnpj, p.qualificacao_socio NULLS LAST,
            data_entrada_sociedade NULLS LAST
    )::integer AS posicao,
    cnpj, razao_social, nome_socio, coalesce(p.qualificacao_socio, '') AS qualificacao_socio
FROM (SELECT DISTINCT deputado_id, cnpj_cpf_fornecedor AS cnpj FROM expenses JOIN silver_deputies USING (deputado_id))
JOIN silver_partners p USING (cnpj)
JOIN silver_companies USING (cnpj)
WHERE length(cnpj) >= 14
QUALIFY posicao <= 20
