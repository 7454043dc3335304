-- Every fact with its names, total and potential revenue.
-- uses: priced_facts
SELECT
    fact_id, name AS category_name, upc, title AS book_title, total_price, stock,
    revenue::DECIMAL(24, 2) AS potential_revenue, number_of_reviews, rating
FROM priced_facts JOIN dim_category USING (category_key) JOIN dim_book USING (book_key)
