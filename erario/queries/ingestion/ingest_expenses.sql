-- uses: page_attempts
SELECT
    request_id, arg_min_null(deputado_id, response_id) AS deputado_id,
    coalesce(count(*) FILTER (sound AND pagina BETWEEN 1 AND pages) = pages, false) AS landed, pages,
    CASE WHEN landed THEN sum(len(records)) FILTER (pagina BETWEEN 1 AND pages) ELSE 0 END::bigint AS records
FROM (
    SELECT *, max(announced) FILTER (sound AND pagina = 1) OVER (PARTITION BY request_id) AS pages
    FROM page_attempts WHERE connector = 'despesas' AND attempt = 1
)
GROUP BY request_id, pages
