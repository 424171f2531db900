"""Structured Streaming versions of the imports, cycles and lookups."""
