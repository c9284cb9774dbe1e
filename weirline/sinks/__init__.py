"""Sinks for readings: the Parquet history, a relational database and CSV exports."""
