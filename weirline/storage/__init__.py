"""Shared scratch space and Parquet tables with atomic writes."""
