-- The transitive closure of "sold on the same page", by each UPC's lowest partner.
-- uses: valid_records
WITH RECURSIVE placings AS (
    SELECT DISTINCT url, upc FROM valid_records
), partners AS (
    SELECT DISTINCT a.upc, b.upc AS partner FROM placings a JOIN placings b USING (url)
), connected AS (
    SELECT upc, partner FROM partners
    UNION
    SELECT c.upc, p.partner FROM connected c JOIN partners p ON p.upc = c.partner
)
SELECT upc, min(partner) AS group_upc, count(*) AS group_size FROM connected GROUP BY upc
