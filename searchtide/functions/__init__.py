"""Column expressions for dates, keywords and unvalidated strings."""
