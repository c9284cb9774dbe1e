"""Collect, clean, store and analyse water level and rainfall time series on Apache Spark."""

__version__ = "0.1.0"
