-- uses: expenses, silver_deputies
SELECT nome_parlamentar, sum(valor_liquido)::decimal(28, 2) AS total
FROM expenses JOIN silver_deputies USING (deputado_id)
GROUP BY nome_parlamentar
