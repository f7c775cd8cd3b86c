"""Structured Streaming jobs that keep warehouse and audit tables current as new rows arrive."""
