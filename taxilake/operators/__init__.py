"""Relational building blocks: dedup, lookups, writers and quality checks."""
