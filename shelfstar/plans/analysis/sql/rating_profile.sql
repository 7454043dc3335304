-- Each category's books by stars.
-- uses: first_facts
SELECT
    category_key,
    coalesce(rating, 0) AS stars,
    name,
    count(*) AS books,
    count(*) / sum(count(*)) OVER (PARTITION BY category_key) AS share,
    coalesce(sum(number_of_reviews), 0)::BIGINT AS reviews,
    sum(total_price)::DOUBLE / count(total_price) AS avg_price
FROM first_facts JOIN dim_category USING (category_key)
GROUP BY category_key, stars, name
