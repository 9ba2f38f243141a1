SELECT id AS deputado_id, row_number() OVER (ORDER BY nullif(nome, '') NULLS LAST, id) AS posicao,
    nullif(nome, '') AS nome_parlamentar, nullif(siglapartido, '') AS sigla_partido, nullif(email, '') AS email
FROM (
    SELECT * FROM raw_deputados WHERE idlegislatura = 57 AND siglauf = 'SP'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
