"""Reusable DataFrame operators: fills, grids, filters, row limits and
aggregates, all keyed by series and ordered by time."""
