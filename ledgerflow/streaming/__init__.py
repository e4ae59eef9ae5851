"""Structured Streaming versions of the ledger's incremental jobs."""
