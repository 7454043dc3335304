-- Consecutive fact ids for all links, after the stored ones.
SELECT
    book_id, category_id,
    (SELECT coalesce(max(fact_id), 0) FROM fact_book)
        + row_number() OVER (ORDER BY book_id, category_id) AS fact_id
FROM bookxcategory
