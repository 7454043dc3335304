-- The facts that rank first by potential revenue in their category.
-- uses: priced_facts
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY category_key ORDER BY revenue DESC) AS place
    FROM priced_facts
    WHERE revenue IS NOT NULL
)
SELECT name AS category_name, title AS book_title, revenue::DECIMAL(24, 2) AS potential_revenue
FROM ranked JOIN dim_category USING (category_key) JOIN dim_book USING (book_key)
WHERE place = 1
