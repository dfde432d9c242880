"""Streaming jobs that consume a feed and incrementally update stored tables.

Each job takes a SparkSession, a data directory and optional ``Settings``, processes the data that
has arrived since its checkpoint, and returns its table. Most must count arbitrarily late events,
so they use no watermark and keep their state in stored tables. The jobs in ``live`` close their
windows by watermark instead. The ``sql`` directory defines the final results in plain SQL.
"""
