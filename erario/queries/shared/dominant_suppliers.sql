-- uses: expenses
-- The suppliers above 40% of a deputy's total. Percentages are rounded in whole numbers, so exactly.
SELECT deputado_id, cnpj_cpf, part AS valor_fornecedor, whole AS valor_total,
    (abs(part * 2000000) + abs(whole * 100))::hugeint // abs(whole * 200)::hugeint / 100 AS percentual
FROM (
    SELECT deputado_id, cnpj_cpf_fornecedor AS cnpj_cpf, sum(valor_liquido)::decimal(28, 2) AS part,
        (sum(sum(valor_liquido)) OVER (PARTITION BY deputado_id))::decimal(28, 2) AS whole
    FROM expenses GROUP BY deputado_id, cnpj_cpf_fornecedor
)
WHERE part * sign(whole) * 5 > abs(whole) * 2
