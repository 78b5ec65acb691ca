"""Batch and streaming readers that always apply the input's declared schema."""
