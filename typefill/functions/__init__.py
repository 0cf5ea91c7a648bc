"""Column expressions for IRIs, N-Triples lines, CSV records and numbers."""
