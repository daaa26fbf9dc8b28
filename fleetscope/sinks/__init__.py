"""Sinks for job results: output folders, event stores and upsert tables."""
