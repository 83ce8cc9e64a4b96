"""Column-level helpers: formulas, strict number parsing, naming and tail probabilities."""
