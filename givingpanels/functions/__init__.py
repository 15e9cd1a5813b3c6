"""Column expressions: donor classification, code repair, numeric parsing, formatting."""
