"""Column expressions for prices and timestamps. All of them run in the JVM."""
