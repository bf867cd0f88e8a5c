"""Structured Streaming jobs over the transfer export, exactly once across restarts."""
