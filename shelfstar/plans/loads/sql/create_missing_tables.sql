-- The six tables after the absent ones are created.
SELECT * FROM (VALUES
    ('category', false, (SELECT count(*) FROM category), 'category_id,name,url'),
    (
        'book', false, (SELECT count(*) FROM book),
        'book_id,upc,title,description,price_no_tax,tax,availability,stock,number_of_reviews,rating'
    ),
    ('bookxcategory', true, 0, 'book_id,category_id'),
    (
        'dim_category', false, (SELECT count(*) FROM dim_category),
        'category_key,category_id,name,url'
    ),
    ('dim_book', true, 0, 'book_key,book_id,upc,title,description'),
    (
        'fact_book', true, 0,
        'fact_id,book_key,category_key,price_no_tax,tax,stock,number_of_reviews,rating'
    )
) AS described (table_name, created, row_count, column_names)
