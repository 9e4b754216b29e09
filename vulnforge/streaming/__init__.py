"""Structured Streaming versions of the update pass, the ledger and the dictionary."""
