"""Build a normalized store, a star schema and analytics from crawled book shops."""

__version__ = "0.1.0"
