-- uses: silver_deputies
SELECT row_number() OVER (ORDER BY nome_parlamentar NULLS LAST, deputado_id) AS parlamentar_key, * EXCLUDE (url_foto)
FROM silver_deputies
