"""Column expressions: periods, numbers, CSV fields, names and coordinates."""
