"""DataFrame transformations. Row-wise and windowing operators support batch and streaming input."""
