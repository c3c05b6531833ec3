"""Readers and writers: input tables, queue files, stored tables and scratch space."""
