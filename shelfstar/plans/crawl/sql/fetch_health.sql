-- Each crawl's fetch attempts by outcome.
SELECT
    crawl_id,
    count(*) AS attempts,
    count(DISTINCT url) AS urls,
    count(DISTINCT url) - count(DISTINCT url) FILTER (body IS NOT NULL) AS urls_without_page,
    count(*) FILTER (status IN (500, 502, 503, 504)) AS retry_statuses,
    count(*) FILTER (status IS NULL) AS no_answer,
    count(body) FILTER (status >= 400) AS error_pages,
    count(*) FILTER (plain_http) AS fallbacks,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM page_fetches)
GROUP BY crawl_id
