"""Data sources and sinks: datasets, drop folders, the warehouse, the outbox and CSV exports."""
