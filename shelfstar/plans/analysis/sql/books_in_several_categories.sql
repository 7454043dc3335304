-- The books with facts in more than one known category.
SELECT
    book_key, upc, title,
    count(*) AS category_count,
    coalesce(string_agg(name, ' | ' ORDER BY name), '') AS category_names
FROM (SELECT DISTINCT book_key, category_key FROM fact_book)
JOIN dim_category USING (category_key)
JOIN dim_book USING (book_key)
GROUP BY book_key, upc, title
HAVING count(*) > 1
