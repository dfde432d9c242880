"""Lazy DataFrame-to-DataFrame transformations.

Operators perform no file I/O and process whatever time range they are given. ``searchlens.plans``
and ``searchlens.jobs`` select the input feeds and time ranges.
"""
