"""Jobs that build and maintain stored tables. Each is safe to interrupt at any point and rerun."""
