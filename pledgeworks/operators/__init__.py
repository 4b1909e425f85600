"""Column-generic DataFrame operators."""
