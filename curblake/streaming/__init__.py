"""Structured Streaming jobs that keep the lake and its live views up to date."""
