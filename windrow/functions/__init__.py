"""Column expressions and row-level helper functions."""
