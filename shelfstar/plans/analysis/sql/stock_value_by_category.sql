-- The potential revenue of each category's stock, and of the catalogue with each book once.
-- uses: first_facts
SELECT
    category_key, name,
    count(fact_id) AS books,
    coalesce(sum(stock), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0)::DECIMAL(34, 2) AS stock_value,
    (
        SELECT coalesce(sum(revenue), 0)::DECIMAL(34, 2)
        FROM first_facts
        WHERE fact_id IN (SELECT min(fact_id) FROM first_facts GROUP BY book_key)
    ) AS catalogue_value
FROM dim_category LEFT JOIN first_facts USING (category_key)
GROUP BY category_key, name
