-- Each UPC's earliest valid record and its number of valid records.
-- uses: valid_records
SELECT
    upc, record_id, seen_at, host, category_name, title, description, price_no_tax, tax,
    availability, stock, number_of_reviews, rating,
    count(*) OVER (PARTITION BY upc) AS sightings
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY upc ORDER BY seen_at, record_id) = 1
