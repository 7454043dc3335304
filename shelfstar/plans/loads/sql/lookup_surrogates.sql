-- Each link's keys in the star, and the first table that has no row for it.
SELECT
    book_id, category_id, book_key, category_key,
    CASE
        WHEN book_id NOT IN (SELECT book_id FROM book) THEN 'book'
        WHEN book_key IS NULL THEN 'dim_book'
        WHEN category_key IS NULL THEN 'dim_category'
    END AS missing
FROM bookxcategory LEFT JOIN dim_book USING (book_id) LEFT JOIN dim_category USING (category_id)
