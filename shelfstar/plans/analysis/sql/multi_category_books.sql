-- The titles with facts in more than one category.
WITH placings AS (
    SELECT DISTINCT title, category_key FROM fact_book JOIN dim_book USING (book_key)
)
SELECT title, count(category_key) AS category_count
FROM placings
GROUP BY title
HAVING category_count > 1
