"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, null
text is treated as empty, long text is never truncated, empty input produces empty output, and an output
column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this library's dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
