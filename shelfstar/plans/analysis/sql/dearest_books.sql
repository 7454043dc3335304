-- The hundred books with the highest totals.
-- uses: priced_facts
SELECT
    row_number() OVER (ORDER BY max(total_price) DESC, book_key)::INTEGER AS place,
    book_key, upc, title,
    max(total_price) AS max_price
FROM priced_facts JOIN dim_book USING (book_key)
WHERE total_price IS NOT NULL
GROUP BY book_key, upc, title
QUALIFY place <= 100
