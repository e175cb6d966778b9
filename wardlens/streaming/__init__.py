"""Tables updated incrementally from file streams.

Clinical records can arrive weeks late and must still be counted, so these streams do not use watermarks.
Spark's state store holds only state bounded by the number of calendar dates. Unbounded history is persisted in tables.
"""
