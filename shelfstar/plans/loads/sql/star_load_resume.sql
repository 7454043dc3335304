-- Each category's facts after a refresh.
-- uses: load_dim_category, star_refresh
WITH facts AS (
    SELECT category_id, stock, 0 AS added FROM fact_book JOIN dim_category USING (category_key)
    UNION ALL
    SELECT category_id, stock, added FROM star_refresh WHERE added = 1
)
SELECT
    category_id, name, is_new,
    count(added) AS fact_count,
    coalesce(sum(added), 0)::BIGINT AS added,
    coalesce(sum(stock), 0)::BIGINT AS total_stock
FROM load_dim_category LEFT JOIN facts USING (category_id)
GROUP BY category_id, name, is_new
