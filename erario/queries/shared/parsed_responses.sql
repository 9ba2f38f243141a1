-- HTTP responses with their body as a JSON document, null unless status and syntax are sound.
SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS json) END AS document FROM api_responses
