"""Column expressions for text, dates, numbers and JSON."""
