SELECT DISTINCT nullif(cnpj, '') AS cnpj, nullif(entry.nome_socio, '') AS nome_socio,
    nullif(entry.qualificacao_socio, '') AS qualificacao_socio,
    nullif(entry.data_entrada_sociedade, '') AS data_entrada_sociedade
FROM (SELECT cnpj, unnest(qsa) AS entry FROM raw_empresas)
