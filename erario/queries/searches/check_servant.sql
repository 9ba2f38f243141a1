SELECT watch_id, s.cpf IS NOT NULL AS found, s.*
FROM watchlist
LEFT JOIN (
    SELECT coalesce(nome, '') AS nome, cpf, coalesce(orgaoservidorlotacao, '') AS orgao_lotacao,
        coalesce(orgaoservidorexercicio, '') AS orgao_exercicio, coalesce(cargo, '') AS cargo,
        coalesce(funcao, '') AS funcao
    FROM raw_servidores
) s ON nullif(regexp_replace(s.cpf, '[.-]', '', 'g'), '') = regexp_replace(termo, '[.-]', '', 'g')
WHERE tipo = 'servidor'
