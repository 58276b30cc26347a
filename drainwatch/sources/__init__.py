"""Readers for the stored ledger tables and landed raw indexer records."""
