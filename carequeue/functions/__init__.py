"""Column expressions for dates, strings and arrays, implemented with Spark built-in functions only."""
