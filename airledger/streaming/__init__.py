"""Structured Streaming queries that keep the store up to date."""
