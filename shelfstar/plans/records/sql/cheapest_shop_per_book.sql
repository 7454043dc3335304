-- The shops whose latest offer of a book is the cheapest in stock.
-- uses: valid_records
WITH latest AS (
    SELECT *
    FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY host, upc ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT
    upc, host, total_price, stock,
    count(*) OVER same_book AS offers,
    max(total_price) OVER same_book AS highest_price
FROM latest
WHERE stock > 0 AND total_price > 0
WINDOW same_book AS (PARTITION BY upc)
QUALIFY total_price = min(total_price) OVER same_book
