-- uses: expenses
SELECT *, media + 3 * desvio_padrao AS limite, (valor - media) / desvio_padrao AS z_score
FROM (
    SELECT cod_documento, deputado_id, valor_liquido AS valor, avg(valor_liquido) OVER own AS media,
        stddev_samp(valor_liquido) OVER own AS desvio_padrao
    FROM expenses
    WINDOW own AS (PARTITION BY deputado_id)
)
WHERE desvio_padrao > 0 AND valor > limite
