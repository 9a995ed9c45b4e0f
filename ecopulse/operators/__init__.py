"""Relational building blocks composed by the reports.

Each operator is a plain DataFrame transformation: joins, grouping, windows
and the built-in sketches.  None evaluates Python per row.
"""
