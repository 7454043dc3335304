-- The facts of a star built from nothing, with both dimensions.
SELECT
    book_id, category_id, upc, title, description, name AS category_name, url AS category_url,
    price_no_tax, tax, stock, number_of_reviews, rating,
    row_number() OVER (ORDER BY book_key, category_key) AS fact_id,
    book_key, category_key
FROM (SELECT DISTINCT * FROM bookxcategory)
JOIN (SELECT *, row_number() OVER (ORDER BY book_id) AS book_key FROM book) USING (book_id)
JOIN (SELECT *, row_number() OVER (ORDER BY category_id) AS category_key FROM category)
    USING (category_id)
