-- uses: expenses, parsed_responses
SELECT
    cnpj,
    CASE WHEN bool_or(json_exists(document, '$.cnpj')) THEN 'enriched'
         WHEN count(response_id) > 0 THEN 'failed' ELSE 'pending' END AS outcome,
    count(response_id) AS lookups,
    arg_min_null(document ->> 'razao_social', response_id) FILTER (json_exists(document, '$.cnpj')) AS razao_social
FROM (SELECT DISTINCT cnpj_cpf_fornecedor AS cnpj FROM expenses WHERE length(cnpj_cpf_fornecedor) >= 14)
LEFT JOIN parsed_responses ON connector = 'empresas' AND termo = cnpj
GROUP BY cnpj
