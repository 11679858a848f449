"""Column helpers and distributed rank and quantile primitives."""
