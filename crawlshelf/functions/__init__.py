"""Column expressions for text, times, URLs, markup and book values. All of them run in the JVM."""
