"""Column-level rules: time handling, calendar, snapping, labels, metrics.

Every function returns a ``pyspark.sql.Column`` built from native
expressions, so it stays inside whole-stage code generation.
"""
