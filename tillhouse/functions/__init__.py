"""Column expressions for text normalization, parsing, date arithmetic and surrogate keys."""
