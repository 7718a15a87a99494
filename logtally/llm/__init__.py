"""Operators that preprocess text corpora for language model training.

The input is a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. The rest of the
library does not import this package.

Operators that add columns preserve the input columns, overwriting any that share a name with an output.
Operators that return a new table ignore columns they don't need. Each text is processed in full, so
task memory is proportional to the longest text in the task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
