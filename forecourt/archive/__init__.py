"""Parse archived daily-sales CSV exports and merge them into a history table."""
