"""Study cohort, weekly and daily time series, and period comparison tables."""
