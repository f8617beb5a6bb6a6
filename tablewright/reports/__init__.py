"""Read-only reports on tables, run logs and monitoring snapshots."""
