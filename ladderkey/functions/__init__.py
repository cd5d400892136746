"""Column expressions for numeric parsing and key formulas."""
