-- Of pages with equal payloads, the one with the largest id is the response and the others revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest FROM pages
),
ranked AS (
    SELECT *, unhex(digest)::BIT::VARCHAR AS bits,
        row_number() OVER same > 1 AS is_revisit, first(page_id) OVER same AS response_id
    FROM payloads
    WINDOW same AS (PARTITION BY digest ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[bits[place:place + 4]::BIT::INTEGER + 1] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, response_id, NULL) AS refers_to,
    NULL::VARCHAR AS error
FROM ranked
