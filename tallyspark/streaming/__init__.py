"""Structured Streaming versions of the rating, reporting and ledger jobs."""
