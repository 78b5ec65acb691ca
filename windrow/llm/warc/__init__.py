"""Read and write WARC files (ISO 28500), and derive metadata and text records from them."""
