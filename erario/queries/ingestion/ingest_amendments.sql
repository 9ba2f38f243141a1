-- uses: parsed_responses
SELECT
    request_id, termo AS nome_autor,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
         WHEN json_type(document) = 'ARRAY' THEN 'landed' ELSE 'invalid' END AS outcome,
    coalesce(json_array_length(document), 0)::bigint AS records
FROM parsed_responses
WHERE connector = 'emendas'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id) = 1
