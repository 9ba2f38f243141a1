-- uses: expenses
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY deputado_id) AS size
    FROM (SELECT DISTINCT deputado_id, cnpj_cpf_fornecedor FROM expenses WHERE cnpj_cpf_fornecedor IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.deputado_id AS deputado_a, b.deputado_id AS deputado_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM purchases a JOIN purchases b USING (cnpj_cpf_fornecedor)
WHERE a.deputado_id < b.deputado_id
GROUP BY a.deputado_id, b.deputado_id, a.size, b.size
HAVING jaccard >= 0.5
