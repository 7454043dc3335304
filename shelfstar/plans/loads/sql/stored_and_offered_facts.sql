-- By source ids: the star's facts, and without a fact id those that a refresh could add.
-- uses: load_dim_book, load_dim_category
WITH facts AS (
    SELECT book_id, category_id, fact_id, price_no_tax, tax, stock, number_of_reviews, rating
    FROM fact_book JOIN dim_book USING (book_key) JOIN dim_category USING (category_key)
    UNION ALL
    SELECT book_id, category_id, NULL, price_no_tax, tax, stock, number_of_reviews, rating
    FROM bookxcategory JOIN book USING (book_id)
)
SELECT facts.*, title, name AS category_name
FROM facts JOIN load_dim_book USING (book_id) JOIN load_dim_category USING (category_id)
