-- Each scraped record once, with its typed fields and its first fault.
-- uses: pivot_attributes
WITH texts AS (
    SELECT
        *,
        regexp_replace(price_text, '[^0-9.]', '', 'g') AS price_digits,
        regexp_replace(tax_text, '[^0-9.]', '', 'g') AS tax_digits,
        regexp_extract(availability, '\(([0-9]+) available\)', 1) AS stock_digits,
        trim(regexp_replace(reviews_text, '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g')) AS reviews_core,
        regexp_extract_all(rating_class, '[^\t-\r\x1c-\x1f\x85\pZ]+')[2] AS word
    FROM (SELECT DISTINCT * FROM raw_products)
    JOIN pivot_attributes USING (record_id)
), typed AS (
    SELECT
        *,
        TRY_CAST(if(price_digits = '', '0', nullif(price_digits, '.')) AS DECIMAL(12, 2))
            AS price_no_tax,
        TRY_CAST(if(tax_digits = '', '0', nullif(tax_digits, '.')) AS DECIMAL(12, 2)) AS tax,
        if(stock_digits = '', 0, TRY_CAST(stock_digits AS INTEGER)) AS stock,
        TRY_CAST(regexp_extract(reviews_core, '^[+-]?[0-9]+$') AS INTEGER) AS number_of_reviews,
        list_position(['One', 'Two', 'Three', 'Four', 'Five'], word) AS rating
    FROM texts
)
SELECT
    *,
    CASE
        WHEN title IS NULL THEN 'no_title'
        WHEN word IS NULL THEN 'no_rating'
        WHEN len([1 FOR a IN attrs IF a.k IS NULL OR a.v IS NULL]) > 0 THEN 'bad_row'
        WHEN upc || price_text || tax_text || availability || reviews_text IS NULL
            THEN 'missing_attribute'
        WHEN price_no_tax + tax IS NULL THEN 'bad_price'
        WHEN number_of_reviews IS NULL THEN 'bad_reviews'
        WHEN stock IS NULL THEN 'bad_stock'
        WHEN length(upc) > 255 THEN 'long_upc'
    END AS reason
FROM typed
