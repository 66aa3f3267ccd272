"""Column expressions: field extraction from log lines and derived columns."""
