-- uses: parsed_responses
-- The responses of the paged sources: their attempt, their records and the page count they announce.
SELECT
    * EXCLUDE (body, document),
    row_number() OVER (PARTITION BY connector, request_id, pagina ORDER BY response_id) AS attempt,
    coalesce(json_type(document, '$.dados') = 'ARRAY', false) AS sound,
    json_extract(document, '$.dados[*]') AS records,
    regexp_extract(
        [link ->> 'href' FOR link IN json_extract(document, '$.links[*]') IF (link ->> 'rel') = 'last'][1],
        'pagina=([0-9]+)', 1
    ) AS last_page,
    if(regexp_matches(last_page, '[1-9]'), try_cast(last_page AS integer), 1) AS announced
FROM parsed_responses
WHERE connector IN ('despesas', 'deputados')
