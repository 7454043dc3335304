-- The first fact of each book in each known category.
-- uses: priced_facts
SELECT *
FROM priced_facts
WHERE book_key IS NOT NULL AND category_key IN (SELECT category_key FROM dim_category)
QUALIFY fact_id = min(fact_id) OVER (PARTITION BY book_key, category_key)
