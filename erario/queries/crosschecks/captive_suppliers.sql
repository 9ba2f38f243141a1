-- uses: expenses
SELECT lpad(digits, greatest(length(digits), 14)::integer, '0') AS cnpj, min(deputado_id) AS deputado_id,
    count(*) AS qtd_notas, sum(valor_liquido)::decimal(28, 2) AS total_recebido
FROM (SELECT *, regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g') AS digits FROM expenses) AS claims
WHERE regexp_matches(digits, '[1-9]')
GROUP BY cnpj
HAVING count(*) >= 10 AND count(DISTINCT claims.deputado_id) = 1 AND max(length(digits)) > 11
