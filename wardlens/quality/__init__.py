"""Data quality checks for the extracts, and the impact of the cleaning and linkage rules."""
