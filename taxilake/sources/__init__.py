"""Readers: landed tables, lookups, monthly files, drifting files and paged endpoints."""
