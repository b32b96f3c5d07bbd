"""Structured Streaming jobs that keep typed lines and sales summaries current."""
