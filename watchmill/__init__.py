"""Spark jobs that turn a TV service's viewing and search logs into audience tables."""

__version__ = "0.1.0"
