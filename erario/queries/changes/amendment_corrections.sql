-- uses: amendment_records
SELECT codigo_emenda, first(nome_autor ORDER BY seq) AS nome_autor, first(valor_pago ORDER BY seq) AS first_pago,
    last(valor_pago ORDER BY seq) AS last_pago, (last_pago::decimal(28, 2) - first_pago)::decimal(28, 2) AS difference
FROM amendment_records
WHERE codigo_emenda IS NOT NULL
GROUP BY codigo_emenda
HAVING first_pago IS DISTINCT FROM last_pago
