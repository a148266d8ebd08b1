"""Column expressions for parsing and formatting, using only built-in Spark functions."""
