-- The typed book fields of each valid record.
-- uses: valid_records
SELECT
    record_id, upc, title, description, price_no_tax, tax, availability, stock, number_of_reviews,
    rating
FROM valid_records
