"""Column expressions: time, JSON, comparisons and distances."""
