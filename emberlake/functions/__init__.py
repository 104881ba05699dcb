"""Column expressions: type conversion, date, numeric and geometry helpers."""
