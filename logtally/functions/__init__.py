"""Column expressions for parsing log line fields. All of them run inside the JVM."""
