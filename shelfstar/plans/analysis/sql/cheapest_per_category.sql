-- Each category's cheapest books.
-- uses: cheapest_facts
SELECT category_name, book_title, total_price FROM cheapest_facts
