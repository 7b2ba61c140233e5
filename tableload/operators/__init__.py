"""Reusable DataFrame operators: entries, marks, layouts and transforms."""
