"""Windowed counts and sums over access logs and edit events, for Spark tables and streams."""

__version__ = "0.1.0"
