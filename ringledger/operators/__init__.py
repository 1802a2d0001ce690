"""Reusable DataFrame transformations for parsing, validation, deduplication and enrichment."""
