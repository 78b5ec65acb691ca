"""Column functions built from native Spark expressions, with no Python UDFs."""
