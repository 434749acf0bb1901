"""Iterative graph algorithms over an edge table with the columns ``src`` and ``dst``.

Every step is a Spark join or aggregation whose result is written to the shared checkpoint directory.
Only counts and sums are collected to the driver.
"""
