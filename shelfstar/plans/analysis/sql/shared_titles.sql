-- The titles of several books, with the categories of all and of any one of those books.
WITH placed AS (
    SELECT
        title, book_key, category_key,
        count(DISTINCT category_key) OVER (PARTITION BY book_key) AS own_categories
    FROM dim_book LEFT JOIN fact_book USING (book_key)
    WHERE title IS NOT NULL
)
SELECT
    title,
    count(DISTINCT book_key) AS books,
    count(DISTINCT category_key) AS category_count,
    max(own_categories) AS max_book_categories,
    category_count > 1 AND max_book_categories = 1 AS merged_only
FROM placed
GROUP BY title
HAVING books > 1
