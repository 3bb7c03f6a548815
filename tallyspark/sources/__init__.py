"""Typed scans of the source tables and table writers."""
