-- The facts with their total price and potential revenue.
SELECT
    *,
    price_no_tax + tax AS total_price,
    (price_no_tax + tax)::DECIMAL(24, 2) * stock AS revenue
FROM fact_book
