"""Page view sources: stored tables, message topics and synthetic load."""
