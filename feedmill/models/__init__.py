"""Models trained on feed data."""
