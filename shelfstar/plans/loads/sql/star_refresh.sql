-- Each pair's facts once pairs without any have got one.
-- uses: stored_and_offered_facts
SELECT
    book_id, category_id, title, category_name,
    greatest(count(fact_id) OVER same_pair, 1) AS fact_count,
    (count(fact_id) OVER same_pair = 0)::BIGINT AS added,
    price_no_tax, tax, stock, number_of_reviews, rating
FROM stored_and_offered_facts
WINDOW same_pair AS (PARTITION BY book_id, category_id)
QUALIFY row_number() OVER (same_pair ORDER BY fact_id DESC NULLS LAST) = 1
