"""Customer account jobs."""
