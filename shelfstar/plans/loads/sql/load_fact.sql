-- The missing facts under the next ids.
-- uses: missing_facts
SELECT
    *,
    (SELECT coalesce(max(fact_id), 0) FROM fact_book)
        + row_number() OVER (ORDER BY book_key, category_key) AS fact_id
FROM missing_facts
