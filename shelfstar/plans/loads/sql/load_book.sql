-- The book table with the unseen UPCs added.
-- uses: unseen_books
SELECT * EXCLUDE (turn), (SELECT coalesce(max(book_id), 0) FROM book) + turn AS book_id
FROM unseen_books
UNION ALL BY NAME
SELECT *, false AS is_new FROM book
