"""Named read-only reports.

Each report takes a SparkSession, a data directory and optional ``Settings``, selects its feeds and
time range, and returns a lazy DataFrame. The ``sql`` directory contains equivalent SQL queries.
"""
