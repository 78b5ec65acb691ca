"""Shards, consumer groups and their read positions."""
