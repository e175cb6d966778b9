"""The dependency graph of the study's datasets, and the jobs that build and save them."""
