-- uses: page_attempts
SELECT connector, request_id, pages,
    coalesce(count(*) FILTER (sound AND pagina BETWEEN 1 AND pages) = pages, false) AS complete,
    CASE WHEN complete THEN sum(len(records)) FILTER (pagina BETWEEN 1 AND pages) END::bigint AS records,
    CASE WHEN complete THEN max(fetched_at) FILTER (pagina BETWEEN 1 AND pages) END AS completed_at
FROM (
    SELECT *, max(announced) FILTER (sound AND pagina = 1) OVER (PARTITION BY connector, request_id) AS pages
    FROM (
        SELECT * FROM page_attempts
        QUALIFY row_number() OVER (PARTITION BY connector, request_id, pagina ORDER BY sound DESC, response_id) = 1
    )
)
GROUP BY connector, request_id, pages
