"""Data sources: stored tables, streaming feeds, text files and the synthetic generator."""
