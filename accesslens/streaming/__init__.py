"""Structured Streaming jobs over arriving log lines and landed log files."""
