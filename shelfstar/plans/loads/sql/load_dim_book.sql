-- The book dimension with the store's other books added.
SELECT book_id, upc, title, description, false AS is_new, book_key FROM dim_book
UNION ALL
SELECT
    book_id, upc, title, description, true,
    (SELECT coalesce(max(book_key), 0) FROM dim_book) + row_number() OVER (ORDER BY book_id)
FROM book ANTI JOIN dim_book USING (book_id)
