-- uses: expenses, company_records
SELECT cnpj, opened AS data_abertura, paid AS primeira_despesa,
    (date_diff('month', opened, paid)
     - (day(paid) < day(opened) AND NOT (paid = last_day(paid) AND opened = last_day(opened)))::integer
    )::integer AS meses_diferenca,
    total_recebido, qtd_notas
FROM (
    SELECT cnpj, opened, min(data_documento)::date AS paid, sum(valor_liquido)::decimal(28, 2) AS total_recebido,
        count(*) AS qtd_notas
    FROM expenses JOIN company_records ON cnpj = cnpj_cpf_fornecedor
    WHERE length(cnpj) >= 14
    GROUP BY cnpj, opened
)
WHERE meses_diferenca < 12
