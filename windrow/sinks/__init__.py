"""Sinks that avoid data loss and duplicates across retries and restarts."""
