-- The pairs on which the star and the normalized store disagree.
WITH stored AS (
    SELECT DISTINCT * FROM bookxcategory JOIN book USING (book_id)
), loaded AS (
    SELECT *, count(*) OVER same_pair AS facts
    FROM fact_book JOIN dim_book USING (book_key) JOIN dim_category USING (category_key)
    WINDOW same_pair AS (PARTITION BY book_id, category_id)
    QUALIFY fact_id = max(fact_id) OVER same_pair
)
SELECT
    book_id, category_id,
    CASE
        WHEN l.fact_id IS NULL THEN 'missing_in_star'
        WHEN s.upc IS NULL THEN 'missing_in_store'
        WHEN s.price_no_tax IS DISTINCT FROM l.price_no_tax
            OR s.tax IS DISTINCT FROM l.tax
            OR s.stock IS DISTINCT FROM l.stock
            OR s.number_of_reviews IS DISTINCT FROM l.number_of_reviews
            OR s.rating IS DISTINCT FROM l.rating THEN 'values_differ'
        WHEN facts > 1 THEN 'repeated'
    END AS issue,
    coalesce(facts, 0) AS fact_count
FROM stored s FULL JOIN loaded l USING (book_id, category_id)
WHERE issue IS NOT NULL
