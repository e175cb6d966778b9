"""Clean the extracts, link them to hospital days and compute daily rates."""
