-- uses: expenses
SELECT *, (sum(total) OVER (PARTITION BY deputado_id, ano ORDER BY mes))::decimal(28, 2) AS year_to_date,
    CASE WHEN lag(ano::bigint * 12 + mes) OVER months = ano::bigint * 12 + mes - 1
         THEN total - lag(total) OVER months END::decimal(28, 2) AS month_change
FROM (
    SELECT deputado_id, ano_referencia AS ano, mes_referencia AS mes, count(*) AS qtd_notas,
        coalesce(sum(valor_liquido), 0)::decimal(28, 2) AS total
    FROM expenses WHERE ano_referencia IS NOT NULL AND mes_referencia BETWEEN 1 AND 12 GROUP BY ALL
)
WINDOW months AS (PARTITION BY deputado_id ORDER BY ano, mes)
