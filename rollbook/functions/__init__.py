"""Column expressions.  All are built-in Spark expressions (JVM side)."""
