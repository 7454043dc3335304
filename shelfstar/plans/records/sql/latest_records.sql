-- Each UPC's latest valid record.
-- uses: valid_records
SELECT *
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY upc ORDER BY seen_at DESC, record_id DESC) = 1
