-- Each valid record's stored book, category and link.
-- uses: valid_records
SELECT
    record_id, upc, category_name, b.book_id, c.category_id,
    EXISTS (
        FROM bookxcategory l WHERE l.book_id = b.book_id AND l.category_id = c.category_id
    ) AS link_stored
FROM valid_records LEFT JOIN book b USING (upc) LEFT JOIN category c ON c.name = category_name
