-- The bodies that are not UTF-8, by shop and declared content type.
SELECT host, content_type, count(*) AS bodies, count(*) - count(text) AS damaged
FROM (SELECT DISTINCT *, try(decode(body)) AS text FROM page_fetches WHERE body IS NOT NULL)
GROUP BY host, content_type
HAVING damaged > 0
