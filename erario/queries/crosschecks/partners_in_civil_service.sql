-- uses: expenses, partner_entries
SELECT *
FROM (
    SELECT cnpj, bare AS cpf, count(DISTINCT post) AS postos
    FROM (
        SELECT *, regexp_replace(cpf, '[.-]', '', 'g') AS bare, row_number() OVER () AS post
        FROM (SELECT DISTINCT * FROM raw_servidores)
    )
    JOIN partner_entries
        ON cnpj_cpf_do_socio = '***' || bare[4:9] || '**' AND upper(trim(nome, ' ')) = upper(trim(nome_socio, ' '))
    WHERE regexp_full_match(bare, '[0-9]{11}') AND trim(nome, ' ') <> ''
    GROUP BY cnpj, bare
)
JOIN (
    SELECT cnpj_cpf_fornecedor AS cnpj, count(DISTINCT deputado_id) AS deputados,
        sum(valor_liquido)::decimal(28, 2) AS total_recebido
    FROM expenses GROUP BY ALL
) USING (cnpj)
