"""Column expressions for type casting, JSON parsing, rounding and text formatting."""
