"""Readers: files, staged drops with lineage, catalog tables."""
