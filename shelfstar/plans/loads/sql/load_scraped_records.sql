-- The store's links after all scraped records are loaded.
-- uses: valid_records, unseen_books
WITH first_namings AS (
    SELECT DISTINCT ON (category_name)
        category_name AS name, category_url AS url, seen_at, record_id
    FROM raw_products
    ORDER BY seen_at, record_id
), categories AS (
    SELECT *, false AS is_new FROM category
    UNION ALL
    SELECT
        coalesce(greatest(
            (SELECT max(category_id) FROM category), (SELECT max(category_id) FROM bookxcategory)
        ), 0) + row_number() OVER (ORDER BY seen_at, record_id),
        name, url, true
    FROM first_namings ANTI JOIN category USING (name)
), books AS (
    SELECT *, false AS is_new FROM book
    UNION ALL BY NAME
    SELECT
        *,
        coalesce(greatest(
            (SELECT max(book_id) FROM book), (SELECT max(book_id) FROM bookxcategory)
        ), 0) + turn AS book_id
    FROM unseen_books
), links AS (
    SELECT book_id, category_id, bool_and(is_new) AS is_new
    FROM (
        SELECT *, false AS is_new FROM bookxcategory
        UNION ALL
        SELECT book_id, category_id, true
        FROM valid_records JOIN books USING (upc) JOIN categories ON name = category_name
    )
    GROUP BY book_id, category_id
)
SELECT
    upc, name AS category_name, url AS category_url, title, price_no_tax, tax, stock,
    number_of_reviews, rating, books.is_new AS new_book, categories.is_new AS new_category,
    links.is_new AS new_link, book_id, category_id
FROM links JOIN books USING (book_id) JOIN categories USING (category_id)
