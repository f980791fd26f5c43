"""Building blocks for streaming jobs: lifecycle, time tracking and state across batches."""
