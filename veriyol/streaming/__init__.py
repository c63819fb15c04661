"""Structured Streaming versions of the jobs that run on arriving data."""
