"""Column expressions. All use built-in Spark functions, so they also work on streaming DataFrames."""
