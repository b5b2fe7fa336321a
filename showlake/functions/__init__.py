"""Column expressions that use only Spark built-in functions, so all row processing stays in the JVM."""
