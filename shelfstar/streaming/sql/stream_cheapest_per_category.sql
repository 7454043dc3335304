-- Each category's cheapest facts.
-- uses: cheapest_facts
SELECT * FROM cheapest_facts
