-- uses: page_attempts
SELECT connector, request_id, pagina, pages, count(response_id) AS attempts,
    arg_max_null(http_status, response_id) AS last_status
FROM (
    SELECT *, unnest(generate_series(1, coalesce(pages, last_sound + 1)))::integer AS pagina
    FROM (
        SELECT connector, request_id, max(pagina) FILTER (sound) AS last_sound,
            CASE WHEN bool_or(sound AND pagina = 1)
                THEN arg_min_null(announced, response_id) FILTER (sound AND pagina = 1) ELSE 1 END AS pages
        FROM page_attempts GROUP BY ALL
    )
)
LEFT JOIN page_attempts USING (connector, request_id, pagina)
GROUP BY connector, request_id, pagina, pages
HAVING count(*) FILTER (sound) = 0
