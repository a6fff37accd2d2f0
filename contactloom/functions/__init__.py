"""Column expressions for text, emails, CSV and JSON. All of them run inside the JVM."""
