"""Column expression helpers based on Spark's built-in functions. Each takes its input columns by name."""
