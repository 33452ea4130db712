"""Column expressions that use only Spark's built-in functions and never trigger a job."""
