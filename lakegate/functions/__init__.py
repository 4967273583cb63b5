"""Column expressions for text, numbers, dates, CSV and JSON, all evaluated inside the JVM."""
