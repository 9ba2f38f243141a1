-- uses: report_summary, risk_classification
SELECT s.* EXCLUDE (media_gasto), coalesce(alertas, 0) AS alertas, coalesce(score_total, 0) AS score_total,
    classificacao
FROM report_summary s LEFT JOIN risk_classification USING (deputado_id)
