"""Column expressions built from Spark built-ins (no per-row Python)."""
