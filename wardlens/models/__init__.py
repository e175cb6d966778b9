"""Statistical models that estimate and explain before-and-after differences.

All stay-level and dose-level processing runs in Spark. Iterative fits collect only aggregates to the driver.
Their size depends on the number of model terms, not the data volume, and is checked before collecting.
"""
