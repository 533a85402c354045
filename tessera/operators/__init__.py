"""General DataFrame operators: projections, filters, joins, aggregates, windows,
set operations, document mutations, text, statistics, graphs and user functions."""
