-- uses: expenses
SELECT deputado_id, row_number() OVER (PARTITION BY deputado_id ORDER BY seq) AS posicao,
    ((posicao + 99) // 100)::integer AS pagina, cod_documento, mes_referencia, tipo_despesa, nome_fornecedor,
    valor_liquido
FROM expenses
WHERE ano_referencia = 2024
