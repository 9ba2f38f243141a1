-- uses: listed_suppliers
SELECT deputado_id, cnpj, 'SUP-004' AS code, 3 AS score, fornecedor, total_recebido, tipo_sancao, data_inicio, data_fim
FROM listed_suppliers
WHERE lista = 'cnep'
