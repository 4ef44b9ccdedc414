"""Column-level functions built from Spark's native expressions."""
