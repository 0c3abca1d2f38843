"""Readers and writers for input tables, CSV exports, reports and persisted tables."""
