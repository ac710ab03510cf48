"""Reusable DataFrame operators: record identity, catalog tables, joins, ranking, windows, sessions and blocked running aggregates."""
