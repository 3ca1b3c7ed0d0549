"""Read-only analytical queries on pings, trips and zones."""
