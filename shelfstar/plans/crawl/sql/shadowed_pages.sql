-- The pages whose first sound body is not their first body.
WITH bodies AS (
    SELECT
        *,
        first_value(fetch_id) OVER in_order AS first_id,
        first_value(status) OVER in_order AS first_status
    FROM page_fetches
    WHERE body IS NOT NULL
    WINDOW in_order AS (PARTITION BY crawl_id, url ORDER BY fetch_id)
)
SELECT crawl_id, url, first_id AS fetch_id, first_status AS status, min(fetch_id) AS sound_fetch_id
FROM bodies
WHERE bodies.status < 400 AND octet_length(body) > 0
GROUP BY crawl_id, url, first_id, first_status
HAVING sound_fetch_id > first_id
