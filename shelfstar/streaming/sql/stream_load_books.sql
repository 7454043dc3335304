-- Each UPC's earliest valid record.
-- uses: first_sighting_per_upc
SELECT * EXCLUDE (host, category_name, sightings) FROM first_sighting_per_upc
