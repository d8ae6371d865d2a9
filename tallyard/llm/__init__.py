"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with `doc_id` and `text` columns. `queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
