-- uses: expenses
SELECT row_number() OVER (ORDER BY min(place)) AS categoria_key, tipo_despesa AS descricao_despesa
FROM expenses
GROUP BY tipo_despesa
