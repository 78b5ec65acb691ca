"""Totals, rankings and models for page edits, and windowed aggregations for generic flat events."""
