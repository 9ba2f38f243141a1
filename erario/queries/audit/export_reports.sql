-- uses: report_summary, report_top_suppliers, report_partners, report_amendments, risk_classification, alerts_all
SELECT deputado_id,
    row_number() OVER (
        PARTITION BY deputado_id
        ORDER BY part, posicao, code, if(code = 'SUP-001', valor, -valor), chave, texto, cod_documento
    ) AS linha,
    secao, code, chave, cod_documento, texto, valor
FROM (
    SELECT deputado_id, 6 AS part, 0 AS posicao, 'alertas' AS secao, code, cnpj_cpf AS chave, cod_documento,
        fornecedor AS texto, measure AS valor
    FROM alerts_all
    UNION ALL SELECT deputado_id, 1, 0, 'resumo', NULL, NULL, NULL, nome_parlamentar, total_gasto FROM report_summary
    UNION ALL SELECT deputado_id, 2, posicao, 'fornecedores', NULL, cnpj_cpf, NULL, fornecedor, total
        FROM report_top_suppliers
    UNION ALL SELECT deputado_id, 3, posicao, 'socios', NULL, cnpj, NULL, nome_socio, NULL FROM report_partners
    UNION ALL SELECT deputado_id, 4, posicao, 'emendas', NULL, codigo_emenda, NULL, localidade_gasto, valor_pago
        FROM report_amendments
    UNION ALL SELECT deputado_id, 5, 0, 'risco', NULL, NULL, NULL, classificacao, score_total FROM risk_classification
)
SEMI JOIN report_summary USING (deputado_id)
