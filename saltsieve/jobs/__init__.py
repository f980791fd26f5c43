"""Runnable jobs, each connecting a source to its output tables."""
