"""Column expressions for the values found in registers, filings and captured responses."""
