"""Column expressions. All use only built-in Spark functions, so no rows are sent to Python workers."""
