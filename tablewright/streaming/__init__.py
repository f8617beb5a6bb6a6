"""Restartable Structured Streaming jobs.

None of the jobs uses a watermark, because late requests, rows and log lines must still be
processed. Micro-batch processing is idempotent, so restarting from a checkpoint neither loses nor
duplicates data.
"""
