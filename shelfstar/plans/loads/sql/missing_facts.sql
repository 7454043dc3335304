-- The facts that the links call for and the star lacks, with its dimensions as they are.
SELECT DISTINCT book_key, category_key, price_no_tax, tax, stock, number_of_reviews, rating
FROM bookxcategory
JOIN book USING (book_id)
JOIN dim_book USING (book_id)
JOIN dim_category USING (category_id)
ANTI JOIN fact_book USING (book_key, category_key)
