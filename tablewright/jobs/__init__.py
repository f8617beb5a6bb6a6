"""Jobs that modify stored tables: single writes and logged, resumable runs."""
