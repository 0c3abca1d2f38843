"""Column expressions for exact arithmetic, local timestamps, business rules and CSV parsing."""
