SELECT
    nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social, nullif(nome_fantasia, '') AS nome_fantasia,
    nullif(data_inicio_atividade, '') AS data_abertura, capital_social,
    nullif(descricao_situacao_cadastral, '') AS situacao_cadastral,
    nullif(cnae_fiscal_descricao, '') AS cnae_principal_descricao, nullif(uf, '') AS uf,
    nullif(municipio, '') AS municipio
FROM raw_empresas
QUALIFY row_number() OVER (PARTITION BY nullif(raw_empresas.cnpj, '') ORDER BY seq) = 1
