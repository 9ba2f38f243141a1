-- uses: agency_contracts
SELECT codigo_orgao, numero, coalesce(fornecedor, '') AS fornecedor, left(coalesce(objeto, ''), 60) AS objeto, valor,
    CASE WHEN valor <> 0 THEN format('{:,.2f}', valor) ELSE '—' END AS valor_texto
FROM agency_contracts
