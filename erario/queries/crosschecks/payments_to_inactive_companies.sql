-- uses: expenses
SELECT cod_documento, deputado_id, cnpj, e.data_documento::date AS data_documento, valor_liquido, seen_inactive_on
FROM expenses e
ASOF JOIN (
    SELECT cnpj, fetched_at::date AS seen_inactive_on,
        last(descricao_situacao_cadastral ORDER BY fetched_at, seq) AS status
    FROM raw_empresas WHERE descricao_situacao_cadastral <> '' GROUP BY ALL
) ON cnpj = cnpj_cpf_fornecedor AND e.data_documento::date >= seen_inactive_on
WHERE status <> 'ATIVA' AND length(cnpj) >= 14
