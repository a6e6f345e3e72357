"""Column expressions composed of Spark built-in functions. They return null on invalid input instead of raising."""
