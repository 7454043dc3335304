-- The number of facts with a book under each category name.
WITH sizes AS (
    SELECT
        name,
        (SELECT count(book_key) FROM fact_book f WHERE f.category_key = c.category_key) AS books
    FROM dim_category c
)
SELECT name, sum(books)::BIGINT AS num_books FROM sizes GROUP BY name
