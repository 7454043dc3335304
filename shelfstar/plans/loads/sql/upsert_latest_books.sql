-- The book table with each UPC's latest valid record merged in.
-- uses: latest_records
WITH sighted AS (
    SELECT
        upc, title, description, price_no_tax, tax, availability, stock, number_of_reviews, rating
    FROM latest_records
), differing AS (
    SELECT * FROM sighted EXCEPT SELECT * EXCLUDE (book_id) FROM book
)
SELECT d.*, 'updated' AS action, book_id FROM differing d JOIN book USING (upc)
UNION ALL
SELECT
    d.*,
    'inserted',
    (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (ORDER BY seen_at, record_id)
FROM differing d JOIN latest_records USING (upc) ANTI JOIN book USING (upc)
UNION ALL
SELECT * EXCLUDE (book_id), 'unchanged', book_id FROM book ANTI JOIN differing USING (upc)
