-- Each shop's records by field and by the shape of the field's text.
-- uses: validated_records
WITH texts AS (
    SELECT
        host,
        unnest(['price_no_tax', 'tax', 'stock', 'number_of_reviews', 'rating']) AS field,
        unnest([price_text, tax_text, availability, reviews_text, rating_class]) AS text,
        unnest([price_no_tax, tax, stock, number_of_reviews, rating]) AS parsed
    FROM validated_records
)
SELECT
    host, field,
    regexp_replace(text, '[0-9]+', '9', 'g') AS format,
    count(*) AS records,
    count(*) - count(parsed) AS unparsed
FROM texts
WHERE text IS NOT NULL
GROUP BY host, field, format
