"""Readers, load jobs and table sinks."""
