-- uses: sanctions
SELECT watch_id, lista, seq, codigo, nome, tipo_sancao, data_inicio, data_fim
FROM (SELECT *, regexp_replace(termo, '[./-]', '', 'g') AS bare FROM watchlist WHERE tipo = 'empresa' AND termo <> '')
JOIN sanctions
    ON CASE WHEN regexp_full_match(bare, '[0-9]+') THEN cnpj_cpf = bare ELSE contains(lower(nome), lower(termo)) END
