"""Column expressions. Every function returns a native ``Column``; none calls Python per row."""
