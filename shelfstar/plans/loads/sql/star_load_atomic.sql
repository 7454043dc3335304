-- Each category's facts before and after one whole appending load.
-- uses: load_dim_book, load_dim_category, stored_and_offered_facts
WITH stored AS (
    SELECT category_id, price_no_tax, tax, stock
    FROM fact_book LEFT JOIN dim_category USING (category_key)
), facts AS (
    SELECT unnest(['stopped', 'committed']) AS stage, * FROM stored
    UNION ALL
    SELECT 'committed', category_id, price_no_tax, tax, stock
    FROM stored_and_offered_facts
    WHERE fact_id IS NULL
), categories AS (
    SELECT 'stopped' AS stage, category_id, name, (SELECT count(*) FROM dim_book) AS book_rows
    FROM dim_category
    UNION ALL
    SELECT 'committed', category_id, name, (SELECT count(*) FROM load_dim_book)
    FROM load_dim_category
)
SELECT
    categories.stage,
    categories.category_id,
    name,
    count(facts.stage) AS fact_count,
    coalesce(sum((price_no_tax + tax)::DECIMAL(24, 2) * stock), 0)::DECIMAL(34, 2) AS stock_value,
    book_rows,
    (SELECT count(*) FROM facts AS every WHERE every.stage = categories.stage) AS fact_rows
FROM categories LEFT JOIN facts USING (stage, category_id)
GROUP BY categories.stage, categories.category_id, name, book_rows
