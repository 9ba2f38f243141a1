-- The first registry record of each company that has an id.
SELECT *,
    CASE WHEN regexp_full_match(data_inicio_atividade, '\d{4}-\d\d-\d\d') AND data_inicio_atividade >= '0001'
         THEN try_cast(data_inicio_atividade AS date) END AS opened
FROM raw_empresas
WHERE cnpj <> ''
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY seq) = 1
