"""Skew-safe window counts and deduplication of page-view streams on Spark."""

__version__ = "0.1.0"
