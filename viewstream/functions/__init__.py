"""Column expressions: time arithmetic, word extraction and strict JSON checks."""
