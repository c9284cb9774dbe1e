"""Data sources: stored tables, the remote source and folders of saved pages."""
