"""Data quality checks for stored tables and the scraped text they were loaded from."""
