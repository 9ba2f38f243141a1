-- uses: gold_fact_expenses
SELECT 'fact_despesas_ceap' AS table_name, count(*) AS row_count, min(despesa_key) AS min_key,
    max(despesa_key) AS max_key, count(*) FILTER (parlamentar_key IS NULL) AS unmatched,
    sum(valor_liquido)::decimal(28, 2) AS valor_liquido
FROM gold_fact_expenses
UNION ALL SELECT 'dim_parlamentar', count(*), min(parlamentar_key), max(parlamentar_key), 0, NULL FROM gold_dim_deputy
UNION ALL SELECT 'dim_fornecedor', count(*), min(fornecedor_key), max(fornecedor_key), 0, NULL FROM gold_dim_supplier
UNION ALL SELECT 'dim_categoria_despesa', count(*), min(categoria_key), max(categoria_key), 0, NULL
    FROM gold_dim_category
