"""Reusable DataFrame operators. Each takes a DataFrame first and returns a DataFrame."""
