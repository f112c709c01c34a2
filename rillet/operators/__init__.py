"""DataFrame-to-DataFrame operators: aggregates, windows, joins, patterns, CDC."""
