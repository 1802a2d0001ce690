"""Analytical queries over calls and the raw feed. Each query returns a DataFrame."""
