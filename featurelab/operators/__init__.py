"""Table-agnostic DataFrame operators that are robust to data skew."""
