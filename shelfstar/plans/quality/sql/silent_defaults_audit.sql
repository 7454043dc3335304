-- The fields of valid records that cleaning defaulted or distorted.
-- uses: valid_records
WITH prices AS (
    SELECT record_id, 'price_no_tax' AS field, price_text AS raw_value, host, upc FROM valid_records
    UNION ALL
    SELECT record_id, 'tax', tax_text, host, upc FROM valid_records
)
SELECT
    record_id, field,
    CASE
        WHEN NOT regexp_matches(raw_value, '[0-9]') THEN 'no_digits'
        WHEN raw_value LIKE '%,%' AND raw_value NOT LIKE '%.%' THEN 'comma_dropped'
        WHEN raw_value LIKE '%-%' THEN 'sign_dropped'
    END AS issue,
    raw_value, host, upc
FROM prices
WHERE issue IS NOT NULL
UNION ALL
SELECT record_id, 'stock', 'no_count', availability, host, upc
FROM valid_records
WHERE availability LIKE 'In stock%' AND stock_digits = ''
UNION ALL
SELECT record_id, 'rating', 'unknown_word', rating_class, host, upc
FROM valid_records
WHERE rating IS NULL
