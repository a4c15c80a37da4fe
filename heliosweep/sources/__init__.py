"""Readers and writers for stored tables, raw result files, CSV exports and job outputs."""
