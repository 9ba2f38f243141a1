-- uses: expenses, silver_deputies
SELECT (3 - grouping(ano_referencia) - grouping(sigla_partido) - grouping(tipo_despesa))::integer AS depth,
    ano_referencia AS ano, sigla_partido, tipo_despesa, count(*) AS qtd_notas, count(DISTINCT deputado_id) AS deputados,
    sum(valor_liquido)::decimal(28, 2) AS total_liquido, sum(valor_glosa)::decimal(28, 2) AS total_glosa
FROM expenses LEFT JOIN silver_deputies USING (deputado_id)
GROUP BY ROLLUP (ano_referencia, sigla_partido, tipo_despesa)
HAVING count(*) > 0
