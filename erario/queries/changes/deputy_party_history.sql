SELECT id AS deputado_id, period_no, siglapartido AS sigla_partido, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to, count(*) AS sightings
FROM (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY fetched_at, seq))::integer AS period_no
    FROM (
        SELECT *,
            siglapartido IS DISTINCT FROM lag(siglapartido) OVER (PARTITION BY id ORDER BY fetched_at, seq) AS changed
        FROM raw_deputados WHERE siglapartido <> ''
    )
)
GROUP BY id, period_no, siglapartido
