-- The facts more than tenfold off their category's lower median.
-- uses: priced_facts
WITH compared AS (
    SELECT *, quantile_disc(total_price, 0.5) OVER (PARTITION BY category_key) AS median_price
    FROM priced_facts
    WHERE category_key IS NOT NULL
)
SELECT
    fact_id, book_key, category_key, total_price, median_price,
    if(total_price > 10 * median_price, 'high', 'low') AS direction
FROM compared
WHERE total_price > 10 * median_price OR 10 * total_price < median_price
