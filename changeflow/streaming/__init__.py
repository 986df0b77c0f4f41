"""Structured Streaming jobs that keep tables current from change files as they land."""
