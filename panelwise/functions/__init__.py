"""Column expressions: exact decimal arithmetic and Unicode name folding."""
