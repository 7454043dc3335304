"""Jobs over the archive of fetched pages: extraction, site traversal and crawl monitoring."""
