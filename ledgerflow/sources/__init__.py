"""Readers for the stored tables and the uploaded CSV files."""

from ledgerflow.sources.tables import read_table, scan_ledger

__all__ = ["read_table", "scan_ledger"]
