"""Column expressions for type conversion, timestamps, JSON parsing and business classification rules."""
