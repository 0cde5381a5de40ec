"""Column expressions built from native Spark functions. None of them raises on invalid values."""
