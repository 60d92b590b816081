"""Column expressions: recodes, safe numeric parsing and hash splits."""
