-- The facts that rank first by total in their category, with their names.
-- uses: priced_facts
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY category_key ORDER BY total_price) AS place
    FROM priced_facts
    WHERE total_price IS NOT NULL
)
SELECT fact_id, category_key, name AS category_name, title AS book_title, total_price
FROM ranked JOIN dim_category USING (category_key) JOIN dim_book USING (book_key)
WHERE place = 1
