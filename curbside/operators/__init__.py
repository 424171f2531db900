"""Reusable relational building blocks: first row per key, forward as-of
join, interval join."""
