-- The first fact of each key pair, and all facts that lack a key.
SELECT *, count(*) OVER same_pair - 1 AS removed
FROM fact_book
WHERE book_key IS NOT NULL AND category_key IS NOT NULL
WINDOW same_pair AS (PARTITION BY book_key, category_key)
QUALIFY fact_id = min(fact_id) OVER same_pair
UNION ALL
SELECT *, 0 FROM fact_book WHERE book_key IS NULL OR category_key IS NULL
