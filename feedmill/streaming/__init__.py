"""Sinks and state for streaming jobs that tolerate restarts and retried micro-batches."""
