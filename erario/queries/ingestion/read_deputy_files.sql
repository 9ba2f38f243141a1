-- uses: landed_records
SELECT
    file_path, posicao, try_cast(record ->> 'id' AS bigint) AS deputado_id,
    nullif(record ->> 'nome', '') AS nome_parlamentar, nullif(record ->> 'siglaPartido', '') AS sigla_partido,
    nullif(record ->> 'siglaUf', '') AS sigla_uf, try_cast(record ->> 'idLegislatura' AS integer) AS id_legislatura,
    nullif(record ->> 'urlFoto', '') AS url_foto, nullif(record ->> 'email', '') AS email
FROM landed_records
WHERE connector = 'deputados'
