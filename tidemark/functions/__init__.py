"""Column expressions for text cleanup, strict parsing, time and money. All run inside the JVM."""
