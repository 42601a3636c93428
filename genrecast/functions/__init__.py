"""Column expressions shared by operators: all built-in Spark functions, no Python UDFs."""
