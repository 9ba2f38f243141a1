-- uses: alert_supplier_concentration, alert_outlier_invoice, alert_recent_supplier
-- uses: alert_capital_mismatch, alert_ceis_supplier, alert_cnep_supplier
SELECT deputado_id, code, cnpj_cpf, fornecedor, cod_documento,
    format('Nota fiscal com valor R${:,.2f} acima de 3 desvios padrão (limite: R${:,.2f})', valor, limite) AS descricao,
    concat(format('R${:,.2f} - ', valor), fornecedor) AS detalhe
FROM alert_outlier_invoice
UNION ALL
SELECT deputado_id, code, cnpj_cpf, fornecedor, NULL,
    concat('Fornecedor concentra ', percentual, '% dos gastos do parlamentar'),
    concat(fornecedor, ' (', percentual, '%)')
FROM alert_supplier_concentration
UNION ALL
SELECT deputado_id, code, cnpj, fornecedor, NULL,
    concat('Fornecedor criado ', meses_diferenca, ' meses antes da primeira despesa'),
    concat(fornecedor, ' (', meses_diferenca, ' meses)')
FROM alert_recent_supplier
UNION ALL
SELECT deputado_id, code, cnpj, fornecedor, NULL,
    concat('Fornecedor recebeu ', percentual_do_capital, '% do seu capital social'),
    concat(fornecedor, format(' (R${:,.2f} / capital R${:,.2f})', total_recebido, capital_social))
FROM alert_capital_mismatch
UNION ALL
SELECT deputado_id, code, cnpj, fornecedor, NULL,
    'Fornecedor consta no CEIS (empresas inidôneas)', concat(fornecedor, ' - CEIS (', tipo_sancao, ')')
FROM alert_ceis_supplier
UNION ALL
SELECT deputado_id, code, cnpj, fornecedor, NULL,
    'Fornecedor consta no CNEP (empresas punidas)', concat(fornecedor, ' - CNEP (', tipo_sancao, ')')
FROM alert_cnep_supplier
