"""Load jobs for the normalized store and the star schema.

Functions that take stores are the jobs. Those that take ``(spark, location)`` are dry runs: they
run the same job on a working copy of the tables at ``location`` and return what it wrote.
"""
