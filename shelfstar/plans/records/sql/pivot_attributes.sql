-- Each record's last value under the five headers that loads read.
SELECT DISTINCT
    record_id,
    [a.v FOR a IN attrs IF a.k = 'UPC'][-1] AS upc,
    [a.v FOR a IN attrs IF a.k = 'Price (excl. tax)'][-1] AS price_text,
    [a.v FOR a IN attrs IF a.k = 'Tax'][-1] AS tax_text,
    [a.v FOR a IN attrs IF a.k = 'Availability'][-1] AS availability,
    [a.v FOR a IN attrs IF a.k = 'Number of reviews'][-1] AS reviews_text
FROM raw_products
