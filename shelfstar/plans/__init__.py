"""The catalogue's batch jobs and queries, from crawled pages to analytics."""
