"""Column expressions built from native Spark functions. Malformed input returns null instead of raising."""
