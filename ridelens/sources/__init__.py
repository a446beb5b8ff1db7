"""Readers and writers: trip tables, trip archives, weather replies and CSV."""
