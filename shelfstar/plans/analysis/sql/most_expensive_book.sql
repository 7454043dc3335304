-- The title with the highest total.
-- uses: priced_facts
SELECT title, max(total_price) AS max_price
FROM priced_facts JOIN dim_book USING (book_key)
GROUP BY title
QUALIFY row_number() OVER (ORDER BY max(total_price) DESC NULLS FIRST, title NULLS LAST) = 1
