"""Column expressions of the billing rules."""
