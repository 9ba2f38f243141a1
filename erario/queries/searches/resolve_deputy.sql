-- uses: silver_deputies
SELECT watch_id, deputado_id,
    row_number() OVER (PARTITION BY watch_id ORDER BY nome_parlamentar, deputado_id) AS posicao,
    nome_parlamentar AS nome, sigla_partido AS partido, sigla_uf AS uf
FROM (
    SELECT watch_id, tipo, try_cast(termo AS bigint) AS deputado_id
    FROM watchlist WHERE regexp_full_match(termo, '[0-9]+')
    UNION ALL
    SELECT watch_id, tipo, deputado_id
    FROM watchlist JOIN silver_deputies ON contains(lower(nome_parlamentar), lower(termo))
    WHERE NOT regexp_full_match(termo, '[0-9]*')
)
LEFT JOIN silver_deputies USING (deputado_id)
WHERE tipo = 'deputado' AND deputado_id IS NOT NULL
