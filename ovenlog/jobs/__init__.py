"""Batch jobs that modify tables. Each is idempotent, so retrying after a failure creates no duplicates."""
