"""Column-level helpers built on Spark SQL built-in functions."""
