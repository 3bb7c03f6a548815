"""Reusable DataFrame operators with no domain knowledge."""
