"""Column expressions that use only built-in Spark functions, so they run inside the JVM."""
