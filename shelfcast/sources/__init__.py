"""Readers and writers for input tables, raw CSV exports, results and merged tables."""
