"""Bed, theatre and consultant utilization across the current and legacy record systems."""
