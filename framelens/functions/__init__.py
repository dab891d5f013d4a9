"""Column expression helpers. Like Spark's built-ins, they accept a Column or a column name."""
