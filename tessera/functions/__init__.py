"""Column expressions: tokenizers and scalar helpers, all built from Spark's own functions."""
