"""Prescribing analyses: drug usage, treatment duration, co-administration and dose-to-order matching."""
