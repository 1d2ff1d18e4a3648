"""Structured Streaming jobs that keep the serving tables current as rows arrive."""
