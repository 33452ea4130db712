"""NumPy kernels that run inside a Spark task on a bounded batch of rows."""
