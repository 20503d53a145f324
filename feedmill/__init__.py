"""Micro-batch analytics for feeds of short posts, on Spark tables and streams."""

__version__ = "0.1.0"
