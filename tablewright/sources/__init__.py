"""Data sources: explicit table schemas, log files and synthetic test tables."""
