"""Readers and writers for raw tables and their schemas, CSV files, and atomically replaced tables."""
