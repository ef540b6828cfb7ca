"""Declared schemas, typed loading with quarantine, and day-partitioned storage."""
