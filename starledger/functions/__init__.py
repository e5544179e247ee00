"""Column expressions: safe ratios, labels, date parts, bands."""
