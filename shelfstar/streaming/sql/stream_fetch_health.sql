-- Each shop's fetch attempts per UTC hour.
SELECT
    host,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (status IN (500, 502, 503, 504)) AS retry_statuses,
    count(*) FILTER (status IS NULL) AS no_answer,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM page_fetches)
GROUP BY host, hour_start
