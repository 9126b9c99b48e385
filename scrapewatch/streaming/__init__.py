"""Structured Streaming jobs that keep the live views up to date."""
