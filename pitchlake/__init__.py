"""Spark pipelines that turn football CSV files into cleaned stage tables and analytics."""

__version__ = "0.1.0"
