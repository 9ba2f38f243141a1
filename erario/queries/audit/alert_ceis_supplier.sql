-- uses: listed_suppliers
SELECT deputado_id, cnpj, 'SUP-003' AS code, 3 AS score, fornecedor, total_recebido, tipo_sancao, data_inicio,
    data_fim, orgao_sancionador
FROM listed_suppliers
WHERE lista = 'ceis'
