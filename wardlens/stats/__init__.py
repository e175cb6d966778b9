"""Exact summary statistics and significance tests for before-and-after comparisons.

Every statistic is derived from the same frequency table of counts per group and value, so one job
handles all strata and variables, and repeated values are pre-aggregated before the shuffle.
"""
