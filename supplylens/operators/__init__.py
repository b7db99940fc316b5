"""Relational operators of the purchasing reports: filters, projections,
aggregations, joins, windows, sorts, set operations, graph grouping and
data-quality checks. Each takes and returns DataFrames."""
