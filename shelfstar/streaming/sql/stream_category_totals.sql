-- Each category's books, highest total and mean total, which is rounded in whole millionths.
-- uses: priced_facts
WITH summed AS (
    SELECT
        c.category_key, name,
        count(fact_id) AS num_books,
        (sum(total_price) * 1000000)::HUGEINT AS millionths,
        nullif(count(total_price), 0) AS n,
        max(total_price) AS max_price
    FROM dim_category c
    LEFT JOIN priced_facts f ON f.category_key = c.category_key AND book_key IS NOT NULL
    GROUP BY c.category_key, name
)
SELECT
    category_key, name, num_books,
    ((sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::BIGINT * 0.000001)::DECIMAL(17, 6)
        AS avg_price,
    max_price
FROM summed
