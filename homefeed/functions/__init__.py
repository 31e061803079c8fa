"""Column expressions for CSV values, dates and coordinates, using only built-in Spark functions."""
