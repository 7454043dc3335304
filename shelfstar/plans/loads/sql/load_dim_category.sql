-- The category dimension with the store's other categories added.
SELECT category_id, name, url, false AS is_new, category_key FROM dim_category
UNION ALL
SELECT
    category_id, name, url, true,
    (SELECT coalesce(max(category_key), 0) FROM dim_category)
        + row_number() OVER (ORDER BY category_id)
FROM category ANTI JOIN dim_category USING (category_id)
