"""End-to-end jobs that load pages or cells into tables and keep those tables up to date."""
