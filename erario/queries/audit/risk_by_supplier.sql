-- uses: alerts_all
SELECT cnpj_cpf, count(DISTINCT deputado_id) AS deputados,
    count(*) FILTER (code = 'SPD-001') AS spd_001, count(*) FILTER (code = 'SPD-002') AS spd_002,
    count(*) FILTER (code = 'SUP-001') AS sup_001, count(*) FILTER (code = 'SUP-002') AS sup_002,
    count(*) FILTER (code = 'SUP-003') AS sup_003, count(*) FILTER (code = 'SUP-004') AS sup_004,
    count(*) AS alertas, sum(score)::bigint AS score_total
FROM alerts_all
WHERE cnpj_cpf IS NOT NULL
GROUP BY cnpj_cpf
