"""Hydrological metrics computed from the stored history."""
