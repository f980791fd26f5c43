"""Shared file system access: directories, metadata files and intermediate tables."""
