-- uses: expenses, silver_deputies
SELECT * EXCLUDE (others, deviation), greatest(deviation, 0.1 * abs(media)) AS desvio_padrao,
    media + 3 * desvio_padrao AS limite, (total - media) / desvio_padrao AS z_score
FROM (
    SELECT *, count(*) OVER peers AS others, avg(total) OVER peers AS media, stddev_samp(total) OVER peers AS deviation
    FROM (
        SELECT deputado_id, sigla_uf, ano_referencia AS ano, tipo_despesa, count(*) AS qtd_notas,
            sum(valor_liquido)::decimal(28, 2) AS total
        FROM expenses JOIN silver_deputies USING (deputado_id)
        GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW peers AS (
        PARTITION BY sigla_uf, ano, tipo_despesa
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE others >= 4 AND desvio_padrao > 0 AND z_score > 3
