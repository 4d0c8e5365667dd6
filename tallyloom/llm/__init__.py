"""Text corpus preprocessing for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and returns one row per input
row. Other columns are ignored, so their names and nulls have no effect. Null text is treated as empty, null ids are
passed through, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
