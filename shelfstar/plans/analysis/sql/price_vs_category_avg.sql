-- Each fact's total against its category's mean, which is rounded in whole millionths.
-- uses: priced_facts
WITH summed AS (
    SELECT
        name, title, total_price,
        (sum(total_price) OVER same_category * 1000000)::HUGEINT AS millionths,
        nullif(count(total_price) OVER same_category, 0) AS n
    FROM priced_facts JOIN dim_category USING (category_key) JOIN dim_book USING (book_key)
    WINDOW same_category AS (PARTITION BY category_key)
)
SELECT
    name AS category_name,
    title AS book_title,
    total_price AS book_price,
    ((sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::BIGINT * 0.000001)::DECIMAL(17, 6)
        AS avg_category_price,
    (book_price - avg_category_price)::DECIMAL(18, 6) AS price_difference
FROM summed
