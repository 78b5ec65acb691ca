"""Shared utilities for running and monitoring streaming queries, watermarks and state."""
