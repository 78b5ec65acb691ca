"""Log parsing: URI decoding, hit extraction, validation and profiling."""
