"""Column expressions for parsing cell values, dates, monetary amounts and CSV text. All of them run in the JVM."""
