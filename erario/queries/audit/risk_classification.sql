-- uses: alerts_all
SELECT deputado_id,
    count(*) FILTER (code = 'SPD-001') AS spd_001, count(*) FILTER (code = 'SPD-002') AS spd_002,
    count(*) FILTER (code = 'SUP-001') AS sup_001, count(*) FILTER (code = 'SUP-002') AS sup_002,
    count(*) FILTER (code = 'SUP-003') AS sup_003, count(*) FILTER (code = 'SUP-004') AS sup_004,
    count(*) AS alertas, sum(score)::bigint AS score_total,
    CASE WHEN score_total <= 3 THEN 'BAIXO' WHEN score_total <= 7 THEN 'MÉDIO'
         WHEN score_total <= 12 THEN 'ALTO' ELSE 'CRÍTICO' END AS classificacao
FROM alerts_all
GROUP BY deputado_id
