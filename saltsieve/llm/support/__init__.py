"""Shared helpers for corpus operators: text splitting, array transfer and executor tasks."""
