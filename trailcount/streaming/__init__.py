"""Structured Streaming over landed JSON-lines files."""
