"""Readers and writers for the stored tables, landing files and API responses."""
