-- The records that fail validation.
-- uses: validated_records
SELECT record_id, host, url, reason FROM validated_records WHERE reason IS NOT NULL
