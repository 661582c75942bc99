"""Readers and writers for feeds, the warehouse, CSV exports and incrementally updated tables."""
