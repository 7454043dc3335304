-- Each shop's latest offer of each book, with its history in brief.
-- uses: valid_records
SELECT
    host, upc,
    last(total_price ORDER BY seen_at, record_id) AS total_price,
    last(stock ORDER BY seen_at, record_id) AS stock,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    min(total_price) AS lowest_price,
    count(*) AS sightings
FROM valid_records
GROUP BY host, upc
