"""Readers: paged feed responses, landed JSON-lines records and stored tables."""
