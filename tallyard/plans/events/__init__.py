"""Jobs that process the application's `events` table."""
