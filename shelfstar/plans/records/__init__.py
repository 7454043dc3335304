"""Validation of scraped product records and analysis of each book's sighting history."""
