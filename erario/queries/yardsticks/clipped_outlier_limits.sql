-- uses: expenses
WITH RECURSIVE clipped (tipo_despesa, cuts, size, amounts) AS (
    SELECT tipo_despesa, 0, count(*), list(valor_liquido) FROM expenses WHERE valor_liquido IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT tipo_despesa, cuts + 1, size, [amount FOR amount IN amounts IF amount <= ceiling]
    FROM (SELECT *, list_avg(amounts) + 3 * list_stddev_samp(amounts) AS ceiling FROM clipped)
    WHERE list_max(amounts) > ceiling AND list_max(amounts) > list_min(amounts)
)
SELECT tipo_despesa, cuts AS rounds, len(amounts) AS kept, size - len(amounts) AS removed, list_avg(amounts) AS media,
    list_stddev_samp(amounts) AS desvio_padrao, media + 3 * desvio_padrao AS limite
FROM clipped
QUALIFY cuts = max(cuts) OVER (PARTITION BY tipo_despesa)
