"""Ingestion of raw feeds, index documents and topic messages."""
