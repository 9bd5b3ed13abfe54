"""Column expression helpers. Each takes column names or SQL expressions and is evaluated entirely in the JVM."""
