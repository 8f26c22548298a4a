"""Column expressions: time, units, forecast errors and CSV records."""
