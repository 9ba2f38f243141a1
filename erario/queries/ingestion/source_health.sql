-- uses: parsed_responses
SELECT connector, fetched_at::date AS fetch_day, count(*) AS responses,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND entries IS NULL) AS malformed, count(entries) AS sound,
    coalesce(sum(entries), 0)::bigint AS records
FROM (
    SELECT *,
        CASE WHEN connector IN ('despesas', 'deputados') AND json_type(document, '$.dados') = 'ARRAY'
                  THEN json_array_length(document, '$.dados')
             WHEN connector = 'emendas' AND json_type(document) = 'ARRAY' THEN json_array_length(document)
             WHEN connector = 'empresas' AND json_exists(document, '$.cnpj') THEN 1
        END AS entries
    FROM parsed_responses
)
GROUP BY ALL
