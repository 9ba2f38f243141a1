-- uses: amendments
SELECT ano, funcao, count(*) AS emendas, sum(valor_empenhado)::decimal(28, 2) AS empenhado,
    sum(valor_liquidado)::decimal(28, 2) AS liquidado, sum(valor_pago)::decimal(28, 2) AS pago,
    sum(valor_resto_pago)::decimal(28, 2) AS resto_pago, pago::double / nullif(empenhado, 0)::double AS paid_share,
    count(*) FILTER (valor_pago = 0) AS unpaid
FROM amendments
GROUP BY ano, funcao
