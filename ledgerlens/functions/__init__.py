"""Column expressions: exact ratio rounding, money, whole months, UTC dates."""
