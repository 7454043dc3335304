-- The report's line for every row of the seven answers.
-- uses: category_count, books_per_category, most_expensive_book, multi_category_books
-- uses: cheapest_per_category, price_vs_category_avg, top_revenue_per_category
SELECT 1 AS question, format('Número de categorías de libros: {}', num_categories) AS line
FROM category_count
UNION ALL
SELECT 2, format('{}: {}', name, num_books)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM books_per_category)
UNION ALL
SELECT 3, format('Libro más caro: {} con precio £{}', title, max_price)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM most_expensive_book)
UNION ALL
SELECT 4, format('{}: {} categorías', title, category_count)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM multi_category_books)
UNION ALL
SELECT 4, 'No hay libros en más de una categoría.' WHERE NOT EXISTS (FROM multi_category_books)
UNION ALL
SELECT 5, format('{}: {} con precio £{}', category_name, book_title, total_price)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM cheapest_per_category)
UNION ALL
SELECT 6, format(
    '{} - {}: Precio del libro = £{}, Precio promedio de la categoría = £{}, Diferencia = £{}',
    category_name, book_title, book_price, avg_category_price, price_difference
)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM price_vs_category_avg)
UNION ALL
SELECT 7, format(
    '{}: {} con ingresos posibles de £{}', category_name, book_title, potential_revenue
)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM top_revenue_per_category)
