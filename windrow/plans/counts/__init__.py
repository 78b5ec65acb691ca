"""Request counts per id and minute, in batch mode and under each streaming policy."""
