-- Runs of equal price and tax among each shop's sightings of a book.
-- uses: valid_records
WITH marked AS (
    SELECT
        *,
        price_no_tax IS DISTINCT FROM lag(price_no_tax) OVER in_time
            OR tax IS DISTINCT FROM lag(tax) OVER in_time AS is_change
    FROM valid_records
    WINDOW in_time AS (PARTITION BY host, upc ORDER BY seen_at, record_id)
), versioned AS (
    SELECT
        *,
        sum(is_change::INTEGER) OVER (PARTITION BY host, upc ORDER BY seen_at, record_id)::INTEGER
            AS version
    FROM marked
)
SELECT
    host, upc, version, price_no_tax, tax,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY host, upc ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM versioned
GROUP BY host, upc, version, price_no_tax, tax
