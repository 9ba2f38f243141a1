-- uses: amendments
SELECT codigo_emenda, row_number() OVER (ORDER BY valor_pago DESC NULLS LAST, seq) AS posicao, nome_autor, funcao,
    valor_empenhado, valor_pago
FROM amendments
WHERE ano = 2024
