-- One fact per link with the store's values; a category that only the star has keeps its own.
WITH categories AS (
    SELECT category_id, name, url FROM category
    UNION ALL
    SELECT category_id, name, url FROM dim_category ANTI JOIN category USING (category_id)
)
SELECT DISTINCT
    book_id, category_id, title, name AS category_name, url AS category_url, price_no_tax, tax,
    stock, number_of_reviews, rating
FROM bookxcategory JOIN book USING (book_id) JOIN categories USING (category_id)
