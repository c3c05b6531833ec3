"""Batch jobs that build, update, maintain and validate lake tables."""
