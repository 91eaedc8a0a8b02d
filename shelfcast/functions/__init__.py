"""Column expressions, all composed from Spark built-in functions and evaluated in the JVM."""
