-- The pairs of categories that share books.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS books
    FROM (SELECT DISTINCT * FROM bookxcategory)
)
SELECT
    a.category_id AS category_a,
    b.category_id AS category_b,
    count(*) AS shared_books,
    a.books AS books_a,
    b.books AS books_b,
    count(*) / (a.books + b.books - count(*)) AS jaccard
FROM links a JOIN links b ON a.book_id = b.book_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.books, b.books
