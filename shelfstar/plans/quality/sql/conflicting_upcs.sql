-- The UPCs with several titles among their valid records.
-- uses: valid_records
SELECT
    upc,
    count(DISTINCT title) AS titles,
    count(*) AS sightings,
    first(title ORDER BY seen_at, record_id) AS first_title,
    first(title ORDER BY same_title DESC, seen_at, record_id) AS commonest_title
FROM (SELECT *, count(*) OVER (PARTITION BY upc, title) AS same_title FROM valid_records)
GROUP BY upc
HAVING titles > 1
