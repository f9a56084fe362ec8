"""Column expressions built only from native Spark functions, so all processing stays in the JVM."""
