-- The stored books that differ from their latest sighting in price, tax or stock.
-- uses: latest_records
SELECT
    book_id, upc, record_id, seen_at,
    b.price_no_tax + b.tax AS stored_total,
    r.total_price AS latest_total,
    b.stock AS stored_stock,
    r.stock AS latest_stock
FROM book b JOIN latest_records r USING (upc)
WHERE (b.price_no_tax = r.price_no_tax AND b.tax = r.tax AND b.stock = r.stock) IS NOT TRUE
