"""Column expressions for dates, money, keys and JSON. All of them run in the JVM."""
