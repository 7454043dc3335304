-- Each pair's facts once every link has got a fresh one.
-- uses: stored_and_offered_facts
SELECT
    book_id, category_id, title, category_name,
    count(*) OVER same_pair AS fact_count,
    count(*) FILTER (fact_id IS NULL) OVER same_pair AS added,
    price_no_tax, tax, stock, number_of_reviews, rating
FROM stored_and_offered_facts
WINDOW same_pair AS (PARTITION BY book_id, category_id)
QUALIFY row_number() OVER (same_pair ORDER BY fact_id DESC NULLS FIRST) = 1
