-- The first valid record of each UPC that is not stored, with its turn among them.
-- uses: first_sighting_per_upc
SELECT
    upc, title, description, price_no_tax, tax, availability, stock, number_of_reviews, rating,
    true AS is_new,
    row_number() OVER (ORDER BY seen_at, record_id) AS turn
FROM first_sighting_per_upc ANTI JOIN book USING (upc)
