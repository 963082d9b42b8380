"""Readers and writers for files, persisted tables and the dashboard database."""
