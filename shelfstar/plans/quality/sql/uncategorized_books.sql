-- The books without a link to an existing category.
SELECT
    book_id, upc, title,
    price_no_tax + tax AS total_price,
    stock,
    (SELECT count(*) FROM bookxcategory l WHERE l.book_id = b.book_id) AS broken_links
FROM book b
WHERE book_id NOT IN (SELECT book_id FROM bookxcategory JOIN category USING (category_id))
