"""Typed readers and writers of the ledger tables and the inbound feed."""
