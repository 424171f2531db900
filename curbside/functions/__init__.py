"""Column expressions: great-circle distance, parsing feed text, rendering
report text."""
