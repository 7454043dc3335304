-- The link table with the sighted pairs added.
-- uses: resolve_ids
SELECT book_id, category_id, false AS is_new FROM bookxcategory
UNION
SELECT book_id, category_id, true
FROM resolve_ids
WHERE book_id IS NOT NULL AND category_id IS NOT NULL AND NOT link_stored
