-- uses: expenses
SELECT deputado_id, qtd_notas, arg_max(digit, excess)::integer AS overused_digit, sum(excess * excess) AS chi_square,
    chi_square > 26.125 AS departs
FROM (
    SELECT deputado_id, digit, len(digits) AS qtd_notas, qtd_notas * log10(1 + 1 / digit) AS expected,
        (len([seen FOR seen IN digits IF seen = digit]) - expected) / sqrt(expected) AS excess
    FROM (
        SELECT deputado_id, list(regexp_extract(valor_documento::varchar, '[1-9]')::integer) AS digits
        FROM expenses WHERE valor_documento > 0 GROUP BY deputado_id HAVING count(*) >= 110
    ), range(1, 10) AS nine(digit)
)
GROUP BY deputado_id, qtd_notas
