"""Filters, aggregates, joins and nesting over typed site frames."""
