"""A dimensional warehouse for courier operations, built and queried with PySpark."""
