"""Read and validate the extracts, and write result tables."""
