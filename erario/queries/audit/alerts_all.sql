-- uses: alert_supplier_concentration, alert_outlier_invoice, alert_recent_supplier
-- uses: alert_capital_mismatch, alert_ceis_supplier, alert_cnep_supplier
SELECT deputado_id, code, cnpj_cpf, fornecedor, cod_documento, score, valor::double AS measure
FROM alert_outlier_invoice
UNION ALL SELECT deputado_id, code, cnpj_cpf, fornecedor, NULL, score, percentual FROM alert_supplier_concentration
UNION ALL SELECT deputado_id, code, cnpj, fornecedor, NULL, score, meses_diferenca FROM alert_recent_supplier
UNION ALL SELECT deputado_id, code, cnpj, fornecedor, NULL, score, percentual_do_capital FROM alert_capital_mismatch
UNION ALL SELECT deputado_id, code, cnpj, fornecedor, NULL, score, total_recebido FROM alert_ceis_supplier
UNION ALL SELECT deputado_id, code, cnpj, fornecedor, NULL, score, total_recebido FROM alert_cnep_supplier
