-- uses: expenses, supplier_groups
SELECT *, 100 * valor_grupo::double / valor_total::double AS percentual
FROM (
    SELECT deputado_id, group_id, count(DISTINCT cnpj) AS empresas, sum(valor_liquido)::decimal(28, 2) AS valor_grupo,
        (sum(sum(valor_liquido)) OVER (PARTITION BY deputado_id))::decimal(28, 2) AS valor_total
    FROM expenses LEFT JOIN supplier_groups ON cnpj = cnpj_cpf_fornecedor
    GROUP BY deputado_id, group_id
)
WHERE empresas > 1 AND valor_grupo * sign(valor_total) * 5 > abs(valor_total) * 2
