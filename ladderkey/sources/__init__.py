"""Readers and writers for the standard tables, CSV deliveries, member and key files, and incremental batch tables."""
