"""Structured Streaming versions of the loads and queries, reading feeds of Parquet files.

Functions named ``start_...`` start a streaming query. Those that take ``(spark, location)`` replay
a stored table through one and return the result. No query uses a watermark, so late data is never
dropped.
"""
