SELECT id AS deputado_id, nullif(nome, '') AS nome_parlamentar, nullif(siglapartido, '') AS sigla_partido,
    nullif(siglauf, '') AS sigla_uf, idlegislatura AS id_legislatura, nullif(urlfoto, '') AS url_foto,
    nullif(email, '') AS email
FROM raw_deputados
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
