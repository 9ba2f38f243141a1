-- uses: silver_deputies, risk_classification
SELECT sigla_partido, sigla_uf, count(*) AS deputados, count(*) FILTER (score = 0) AS sem_alerta,
    count(*) FILTER (score BETWEEN 1 AND 3) AS baixo, count(*) FILTER (score BETWEEN 4 AND 7) AS medio,
    count(*) FILTER (score BETWEEN 8 AND 12) AS alto, count(*) FILTER (score >= 13) AS critico,
    avg(score) AS mean_score, first(deputado_id ORDER BY score DESC, deputado_id) AS top_deputado_id
FROM (
    SELECT *, coalesce(score_total, 0) AS score FROM silver_deputies LEFT JOIN risk_classification USING (deputado_id)
)
GROUP BY sigla_partido, sigla_uf
