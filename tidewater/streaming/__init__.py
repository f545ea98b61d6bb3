"""Structured Streaming runners for the continuous jobs."""
