-- uses: resolve_deputy, report_summary, risk_classification
SELECT watch_id, outcome, deputado_id,
    CASE WHEN outcome = 'resolved' THEN coalesce(total_despesas, 0) END AS total_despesas, total_gasto,
    CASE WHEN outcome = 'resolved' THEN coalesce(alertas, 0) END AS alertas,
    CASE WHEN outcome = 'resolved' THEN coalesce(score_total, 0) END AS score_total, classificacao
FROM (
    SELECT watch_id,
        CASE count(deputado_id) WHEN 0 THEN 'not_found' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
        CASE WHEN count(deputado_id) = 1 THEN min(deputado_id) END AS deputado_id
    FROM watchlist LEFT JOIN resolve_deputy USING (watch_id)
    WHERE tipo = 'deputado'
    GROUP BY watch_id
)
LEFT JOIN report_summary USING (deputado_id)
LEFT JOIN risk_classification USING (deputado_id)
