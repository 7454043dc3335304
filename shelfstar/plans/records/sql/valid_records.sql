-- The scraped records without a fault, with their total price.
-- uses: validated_records
SELECT *, price_no_tax + tax AS total_price FROM validated_records WHERE reason IS NULL
