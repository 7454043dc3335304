-- The number of rows that break each rule. Every table is first turned into one flag per rule.
WITH flags AS (
    SELECT
        'category' AS table_name,
        category_id IS NULL OR count(*) OVER (PARTITION BY category_id) > 1 AS primary_key,
        count(name) OVER (PARTITION BY name) > 1 AS "unique",
        length(name) > 255 AS length
    FROM category
    UNION ALL BY NAME
    SELECT
        'book' AS table_name,
        book_id IS NULL OR count(*) OVER (PARTITION BY book_id) > 1 AS primary_key,
        count(upc) OVER (PARTITION BY upc) > 1 AS "unique",
        length(upc) > 255 AS length
    FROM book
    UNION ALL BY NAME
    SELECT
        'bookxcategory' AS table_name,
        book_id IS NULL OR category_id IS NULL
            OR count(*) OVER (PARTITION BY book_id, category_id) > 1 AS primary_key,
        book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM book) AS book_reference,
        category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category)
            AS category_reference
    FROM bookxcategory
    UNION ALL BY NAME
    SELECT
        'dim_category' AS table_name,
        category_key IS NULL OR count(*) OVER (PARTITION BY category_key) > 1 AS primary_key,
        count(category_id) OVER (PARTITION BY category_id) > 1 AS "unique",
        length(name) > 255 AS length
    FROM dim_category
    UNION ALL BY NAME
    SELECT
        'dim_book' AS table_name,
        book_key IS NULL OR count(*) OVER (PARTITION BY book_key) > 1 AS primary_key,
        count(book_id) OVER (PARTITION BY book_id) > 1 AS "unique",
        length(upc) > 255 AS length
    FROM dim_book
    UNION ALL BY NAME
    SELECT
        'fact_book' AS table_name,
        fact_id IS NULL OR count(*) OVER (PARTITION BY fact_id) > 1 AS primary_key,
        book_key IS NOT NULL AND category_key IS NOT NULL
            AND count(*) OVER (PARTITION BY book_key, category_key) > 1 AS grain,
        book_key IS NOT NULL AND book_key NOT IN (SELECT book_key FROM dim_book) AS book_reference,
        category_key IS NOT NULL AND category_key NOT IN (SELECT category_key FROM dim_category)
            AS category_reference
    FROM fact_book
), checks AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE broken
), rules AS (
    SELECT table_name, unnest(names) AS rule
    FROM (VALUES
        ('category', ['primary_key', 'unique', 'length']),
        ('book', ['primary_key', 'unique', 'length']),
        ('bookxcategory', ['primary_key', 'book_reference', 'category_reference']),
        ('dim_category', ['primary_key', 'unique', 'length']),
        ('dim_book', ['primary_key', 'unique', 'length']),
        ('fact_book', ['primary_key', 'grain', 'book_reference', 'category_reference'])
    ) AS declared (table_name, names)
)
SELECT table_name, rule, count(*) FILTER (broken) AS violations
FROM rules LEFT JOIN checks USING (table_name, rule)
GROUP BY table_name, rule
