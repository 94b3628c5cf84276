"""Column expressions for text, dates and times, using only built-in Spark functions."""
