-- uses: page_attempts
SELECT
    request_id, arg_min_null(termo, response_id) AS legislatura,
    coalesce(count(*) FILTER (taken AND pagina BETWEEN 1 AND pages) = pages, false) AS landed, pages,
    CASE WHEN landed THEN sum(len(records)) FILTER (taken AND pagina BETWEEN 1 AND pages) ELSE 0 END::bigint AS records,
    CASE WHEN landed THEN sum(attempt - 1) FILTER (taken AND pagina BETWEEN 1 AND pages) ELSE 0 END::bigint AS retries
FROM (
    SELECT *,
        attempt = min(attempt) FILTER (sound) OVER (PARTITION BY request_id, pagina) AS taken,
        max(announced) FILTER (sound AND pagina = 1) OVER (PARTITION BY request_id) AS pages
    FROM page_attempts
    WHERE connector = 'deputados' AND attempt <= CASE WHEN pagina = 1 THEN 1 ELSE 3 END
)
GROUP BY request_id, pages
