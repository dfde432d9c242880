"""Batch jobs that maintain tables in the store.

Each job takes a session, a data directory and optional ``Settings``, writes its output and returns
the stored result. All jobs are safe to rerun after an interruption. The ``sql`` directory contains
the reference SQL for their results.
"""
